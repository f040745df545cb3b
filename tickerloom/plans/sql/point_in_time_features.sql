-- The model features from forward filling and expanding statistics only.
WITH session_flows AS (SELECT * FROM ingest_flows WHERE date IN (SELECT date FROM open_days)),
grid AS (SELECT ticker, unnest((SELECT list(date) FROM open_days)) AS date FROM traded_bars GROUP BY ticker),
gappy AS (SELECT * FROM grid LEFT JOIN traded_bars USING (ticker, date) LEFT JOIN session_flows USING (ticker, date)),
filled AS (
    SELECT ticker, date,
           last_value(COLUMNS(* EXCLUDE (ticker, date)) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date)
    FROM gappy
),
scaled AS (
    SELECT ticker, date, bar_id, flow_id, open, high, low, close, nullif(lag(final_price) OVER so_far, 0) AS base,
           CASE WHEN min(COLUMNS('volume|buy|sell')) OVER so_far = max(COLUMNS('volume|buy|sell')) OVER so_far THEN 0
                ELSE (COLUMNS('volume|buy|sell') - avg(COLUMNS('volume|buy|sell')) OVER so_far)
                     / stddev_pop(COLUMNS('volume|buy|sell')) OVER so_far
           END
    FROM filled
    WINDOW so_far AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, volume AS volume_rate, (high - base) / base AS high_rate, (low - base) / base AS low_rate,
       (open - base) / base AS open_rate, (close - base) / base AS earning_rate, COLUMNS('_(buy|sell)_')
FROM scaled
WHERE bar_id IS NOT NULL AND flow_id IS NOT NULL
