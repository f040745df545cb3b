-- The aligned bars with their rates against the previous official close, before null rates are filled.
SELECT *,
       lag(final_price) OVER (PARTITION BY ticker ORDER BY date) AS prev_price,
       (high - prev_price) / nullif(prev_price, 0) AS high_rate,
       (low - prev_price) / nullif(prev_price, 0) AS low_rate,
       (open - prev_price) / nullif(prev_price, 0) AS open_rate,
       (close - prev_price) / nullif(prev_price, 0) AS earning_rate
FROM ingest_price_bars
