-- One bar per listed ticker and session; each gap takes the nearest earlier value, or else the nearest later one.
WITH grid AS (SELECT ticker, unnest((SELECT list(date) FROM open_days)) AS date FROM traded_bars GROUP BY ticker),
gappy AS (
    SELECT ticker, date, j_date, open, high, low, close, final_price, volume, value, trade_count, bar_id
    FROM grid JOIN open_days USING (date) LEFT JOIN traded_bars USING (ticker, date)
)
SELECT ticker, date, j_date,
       coalesce(last_value(COLUMNS(* EXCLUDE (ticker, date, j_date, bar_id)) IGNORE NULLS) OVER earlier,
                last_value(COLUMNS(* EXCLUDE (ticker, date, j_date, bar_id)) IGNORE NULLS) OVER later),
       bar_id IS NULL AS is_filled
FROM gappy
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING),
       later AS (PARTITION BY ticker ORDER BY date DESC ROWS UNBOUNDED PRECEDING)
