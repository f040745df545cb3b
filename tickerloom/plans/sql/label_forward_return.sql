-- Label method 2: the returns of this session and the next five add up to a gain.
WITH summed AS (
    SELECT ticker, date,
           sum(earning_rate) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS total
    FROM unfilled_rates
)
SELECT ticker, date, if(abs(total) > 1e-12, total, 0) AS roc, if(roc > 0, 1, 0) AS label FROM summed
