-- The dimensions of each list's panel before balancing, and the members that lack a feed.
WITH shapes AS (
    SELECT universe_id,
           count(DISTINCT history.ticker) AS tickers, count(DISTINCT date) AS dates, count(date) AS row_count
    FROM universes LEFT JOIN read_universes USING (universe_id) LEFT JOIN merge_stock_flows history USING (ticker)
    GROUP BY universe_id
),
gaps AS (
    SELECT universe_id, count(*) AS members,
           list(ticker ORDER BY ticker) FILTER (ticker NOT IN (SELECT ticker FROM ingest_price_bars)) AS missing_bars,
           list(ticker ORDER BY ticker) FILTER (ticker NOT IN (SELECT ticker FROM flow_features)) AS missing_flows
    FROM read_universes
    GROUP BY universe_id
)
SELECT universe_id, coalesce(members, 0) AS members, tickers, dates, row_count,
       coalesce(missing_bars, []) AS missing_bars, coalesce(missing_flows, []) AS missing_flows,
       row_count > 0 AND row_count = dates * members AS is_balanced
FROM shapes LEFT JOIN gaps USING (universe_id)
