-- Closes rebuilt from their first 25, 50 and 100 Fourier terms by the defining sums, and the labels that follow.
WITH series AS (SELECT ticker, list(close ORDER BY date) AS x, count(*) AS n FROM ingest_price_bars GROUP BY ticker),
spectra AS (
    SELECT ticker, n,
           [list_sum([x[t + 1] * cos(2 * pi() * (k * t % n) / n) FOR t IN range(n)]) FOR k IN range(100)] AS a,
           [list_sum([x[t + 1] * sin(2 * pi() * (k * t % n) / n) FOR t IN range(n)]) FOR k IN range(100)] AS b
    FROM series
),
terms AS (
    SELECT ticker, date, n,
           [a[k + 1] * cos(2 * pi() * (k * session_idx % n) / n) + b[k + 1] * sin(2 * pi() * (k * session_idx % n) / n)
            FOR k IN range(least(100, n))] AS waves
    FROM ingest_price_bars JOIN open_days USING (date) JOIN spectra USING (ticker)
),
smoothed AS (
    SELECT ticker, date, unnest([25, 50, 100]) AS setting,
           unnest([list_sum(waves[1:cutoff]) / n FOR cutoff IN [25, 50, 100]]) AS smooth_close
    FROM terms
)
SELECT *, if(lead(smooth_close) OVER (PARTITION BY ticker, setting ORDER BY date) - smooth_close > 1e-6, 1, 0) AS label
FROM smoothed
