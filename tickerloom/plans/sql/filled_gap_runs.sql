-- The runs of consecutive filled sessions, and the price jump at the end of the inner ones.
WITH filled AS (
    SELECT *, session_idx - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM ingest_price_bars JOIN open_days USING (date)
    WHERE is_filled
),
runs AS (
    SELECT ticker, min(date) AS start_date, max(date) AS date, count(*) AS sessions FROM filled GROUP BY ticker, run
),
jumps AS (
    SELECT ticker, date,
           (lead(open) OVER (PARTITION BY ticker ORDER BY date) - final_price) / nullif(final_price, 0) AS jump
    FROM ingest_price_bars
),
kinds AS (
    SELECT *, CASE WHEN start_date = (SELECT min(date) FROM open_days) THEN 'leading'
                   WHEN date = (SELECT max(date) FROM open_days) THEN 'trailing'
                   ELSE 'inner'
              END AS kind
    FROM runs JOIN jumps USING (ticker, date)
)
SELECT ticker, start_date, date AS end_date, sessions, kind, if(kind = 'inner', jump, NULL) AS reopen_rate FROM kinds
