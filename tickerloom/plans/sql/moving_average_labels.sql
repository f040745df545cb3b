-- Labels from centred averages of the close over 5, 7 and 11 rows.
WITH settings AS (SELECT ticker, date, close, unnest([5, 7, 11]) AS setting FROM ingest_price_bars),
averaged AS (
    SELECT *, avg(close) OVER (
        PARTITION BY ticker, setting ORDER BY date ROWS BETWEEN setting // 2 PRECEDING AND setting // 2 FOLLOWING
    ) AS average
    FROM settings
)
SELECT ticker, date, setting,
       if(lead(average) OVER (PARTITION BY ticker, setting ORDER BY date) - average > 1e-6, 1, 0) AS label
FROM averaged
