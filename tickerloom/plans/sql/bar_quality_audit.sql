-- What became of each ticker's landed bars, and the faults of the usable ones.
WITH classed AS (
    SELECT bar.*, open_days.j_date AS true_j_date,
           list_filter([open, high, low, close, final_price], lambda x: isfinite(x)) AS prices,
           CASE WHEN row_number() OVER (PARTITION BY bar_id) > 1 THEN 'repeated'
                WHEN date IS NULL THEN 'undated'
                WHEN session_idx IS NULL THEN 'off_session'
                WHEN rank() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) > 1 THEN 'superseded'
                ELSE 'usable'
           END AS class
    FROM price_bars bar LEFT JOIN open_days USING (date)
)
SELECT ticker, ticker IN (SELECT ticker FROM read_universes) AS is_listed, count(*) AS landed_rows,
       count(*) FILTER (class = 'repeated') AS repeated,
       count(*) FILTER (class = 'undated') AS undated,
       count(*) FILTER (class = 'off_session') AS off_session,
       count(*) FILTER (class = 'superseded') AS superseded,
       count(*) FILTER (class = 'usable') AS usable,
       count(*) FILTER (class = 'usable' AND (volume IS NULL OR len(prices) < 5)) AS incomplete,
       count(*) FILTER (class = 'usable' AND list_min(prices) <= 0) AS nonpositive,
       count(*) FILTER (class = 'usable' AND isfinite(high) AND isfinite(low) AND high < low) AS inverted,
       count(*) FILTER (class = 'usable' AND j_date IS DISTINCT FROM true_j_date) AS wrong_j_date
FROM classed
GROUP BY ticker
