-- How many of each list's members have arrived for each session, and when the last one did.
WITH arrivals AS (
    SELECT ticker, date, min(fetched_at) AS first_seen FROM price_bars JOIN open_days USING (date) GROUP BY ticker, date
)
SELECT universe_id, date, members, count(*) AS arrived, arrived = members AS is_complete,
       CASE WHEN is_complete THEN max(first_seen) END AS completed_at
FROM read_universes JOIN list_sizes USING (universe_id) JOIN arrivals USING (ticker)
GROUP BY universe_id, date, members
