-- Each list's bars on the sessions where every member really traded.
SELECT universe_id, ticker, date, close, volume
FROM read_universes JOIN list_sizes USING (universe_id) JOIN ingest_price_bars USING (ticker)
WHERE NOT is_filled
QUALIFY count(*) OVER (PARTITION BY universe_id, date) = members
