-- Rates, scaled volume and both labels of each index; incomplete rows are dropped last.
WITH rated AS (
    SELECT index_code, date, j_date, volume, nullif(lag(close) OVER in_order, 0) AS base,
           (high - base) / base AS high_rate, (low - base) / base AS low_rate,
           (open - base) / base AS open_rate, (close - base) / base AS earning_rate,
           CASE WHEN min(volume) OVER whole = max(volume) OVER whole THEN 0
                ELSE (volume - avg(volume) OVER whole) / stddev_pop(volume) OVER whole
           END AS volume_rate,
           avg(close) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS average
    FROM ingest_index_bars
    WINDOW whole AS (PARTITION BY index_code), in_order AS (PARTITION BY index_code ORDER BY date)
),
labelled AS (
    SELECT * EXCLUDE (base, average),
           if(lead(average) OVER in_order - average > 1e-6, 1, 0) AS label,
           if(lead(earning_rate) OVER in_order > 0, 1, 0) AS label_next
    FROM rated
    WINDOW in_order AS (PARTITION BY index_code ORDER BY date)
)
SELECT * FROM labelled WHERE COLUMNS(*) IS NOT NULL
