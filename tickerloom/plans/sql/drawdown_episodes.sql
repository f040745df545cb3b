-- The runs of bars that an account spends below its peak.
WITH curve AS (
    SELECT *, row_number() OVER in_order AS bar_no, lead(date) OVER in_order AS next_date
    FROM equity_curve
    WINDOW in_order AS (PARTITION BY ticker ORDER BY date)
),
below AS (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run FROM curve WHERE drawdown_pct > 1e-9
),
measured AS (SELECT *, max(drawdown_pct) OVER (PARTITION BY ticker, run) AS depth_pct FROM below)
SELECT ticker, min(date) AS start_date, min(date) FILTER (depth_pct - drawdown_pct <= 1e-9) AS trough_date,
       last(next_date ORDER BY date) AS recovery_date, count(*) AS bars, depth_pct
FROM measured
GROUP BY ticker, run, depth_pct
