-- Flows scaled per ticker over the study range, closed days included, then aligned to the sessions and filled.
WITH measures AS (
    SELECT * EXCLUDE (flow_id) FROM ingest_flows WHERE date IN (SELECT date FROM trading_calendar)
),
scaled AS (
    SELECT ticker, date,
           CASE WHEN min(COLUMNS('_')) OVER whole = max(COLUMNS('_')) OVER whole THEN 0 * abs(COLUMNS('_'))
                ELSE (COLUMNS('_') - avg(COLUMNS('_')) OVER whole) / stddev_pop(COLUMNS('_')) OVER whole
           END
    FROM measures
    WINDOW whole AS (PARTITION BY ticker)
),
on_sessions AS (SELECT * FROM scaled WHERE date IN (SELECT date FROM open_days)),
grid AS (SELECT ticker, unnest((SELECT list(date) FROM open_days)) AS date FROM on_sessions GROUP BY ticker)
SELECT ticker, date,
       coalesce(last_value(COLUMNS('_') IGNORE NULLS) OVER earlier, last_value(COLUMNS('_') IGNORE NULLS) OVER later)
FROM grid LEFT JOIN on_sessions USING (ticker, date)
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING),
       later AS (PARTITION BY ticker ORDER BY date DESC ROWS UNBOUNDED PRECEDING)
