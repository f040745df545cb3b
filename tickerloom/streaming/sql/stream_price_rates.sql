-- The listed tickers' current bars on sessions, with rates against the bar before.
SELECT ticker, date, bar_id, lag(date) OVER in_order AS prev_date, lag(final_price) OVER in_order AS prev_price,
       (high - prev_price) / nullif(prev_price, 0) AS high_rate, (low - prev_price) / nullif(prev_price, 0) AS low_rate,
       (open - prev_price) / nullif(prev_price, 0) AS open_rate,
       (close - prev_price) / nullif(prev_price, 0) AS earning_rate
FROM traded_bars
WINDOW in_order AS (PARTITION BY ticker ORDER BY date)
