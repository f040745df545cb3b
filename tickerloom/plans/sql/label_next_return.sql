-- Label method 0: the next close is above this official close.
SELECT ticker, date,
       (lead(close) OVER (PARTITION BY ticker ORDER BY date) - final_price) / nullif(final_price, 0) AS next_rate,
       if(next_rate > 0, 1, 0) AS label
FROM ingest_price_bars
