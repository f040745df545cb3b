-- The current bars, and whether they differ from the load of everything fetched before October 2023.
WITH first_load AS (
    SELECT ticker, date, arg_max(bar_id, (fetched_at, bar_id)) AS first_id
    FROM price_bars
    WHERE fetched_at < TIMESTAMP '2023-10-01'
    GROUP BY ticker, date
)
SELECT ticker, date, bar_id, open, high, low, close, final_price, volume,
       CASE WHEN first_id IS NULL THEN 'inserted' WHEN first_id != bar_id THEN 'updated' ELSE 'kept' END AS outcome
FROM current_bars LEFT JOIN first_load USING (ticker, date)
