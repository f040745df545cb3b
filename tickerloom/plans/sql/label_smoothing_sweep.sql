-- Up labels, label changes and the longest unchanged run, per ticker and smoother setting.
WITH labelled AS (
    SELECT ticker, date, 'moving_average' AS smoother, setting, label FROM moving_average_labels
    UNION ALL SELECT ticker, date, 'fourier', setting, label FROM fourier_labels
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, smoother, setting ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, smoother, setting, label ORDER BY date) AS run
    FROM labelled
),
runs AS (SELECT ticker, smoother, setting, label, run, count(*) AS length FROM numbered GROUP BY ALL)
SELECT ticker, smoother, setting, sum(label * length)::BIGINT AS ups, count(*) - 1 AS flips, max(length) AS longest_run
FROM runs
GROUP BY ALL
