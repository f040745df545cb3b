-- Every day of the Jalali years 1278 to 1479, dated by counting days from 1402-01-01, which is 2023-03-21.
WITH years AS (SELECT unnest(range(1278, 1480)) AS y),
months AS (SELECT y, unnest(range(1, 13)) AS m, y % 33 IN (1, 5, 9, 13, 17, 22, 26, 30) AS is_leap FROM years),
days AS (
    SELECT y, m, unnest(generate_series(1, CASE WHEN m <= 6 THEN 31 WHEN m <= 11 OR is_leap THEN 30 ELSE 29 END)) AS d
    FROM months
),
counted AS (SELECT printf('%04d-%02d-%02d', y, m, d) AS j_date, *, row_number() OVER (ORDER BY y, m, d) AS n FROM days)
SELECT DATE '2023-03-21' + (n - (SELECT n FROM counted WHERE j_date = '1402-01-01'))::INT AS date, j_date, y, m, d
FROM counted
