-- Beta, correlation and label agreement of each stock with each index, over really traded sessions.
WITH pairs AS (
    SELECT ticker, index_code, stock.earning_rate AS s, market.earning_rate AS m, stock.label = market.label AS agree
    FROM stock_features stock JOIN index_features market USING (date)
    WHERE NOT is_filled AND stock.earning_rate IS NOT NULL
)
SELECT ticker, index_code, count(*) AS sessions,
       CASE WHEN count(DISTINCT m) > 1 THEN covar_pop(s, m) / var_pop(m) END AS beta,
       CASE WHEN count(DISTINCT m) > 1 AND count(DISTINCT s) > 1 THEN corr(s, m) END AS correlation,
       avg(agree::INT) AS label_agreement
FROM pairs
GROUP BY ticker, index_code
