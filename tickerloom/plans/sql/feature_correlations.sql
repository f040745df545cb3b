-- Pearson's coefficient of every two of the model features and the label, over the rows that have both.
WITH wide AS (
    SELECT ticker, date, label::DOUBLE AS label,
           volume_rate, high_rate, low_rate, open_rate, earning_rate, COLUMNS('_(buy|sell)_')
    FROM merge_stock_flows
),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (ticker, date))))),
names AS (
    SELECT name
    FROM (SELECT max(COLUMNS(* EXCLUDE (ticker, date))) FROM wide) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(*)))
),
every_pair AS (SELECT a.name AS variable_a, b.name AS variable_b FROM names a JOIN names b ON a.name < b.name),
pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM long a JOIN long b ON a.ticker = b.ticker AND a.date = b.date AND a.name < b.name
)
SELECT variable_a, variable_b, count(x) AS row_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM every_pair LEFT JOIN pairs USING (variable_a, variable_b)
GROUP BY variable_a, variable_b
