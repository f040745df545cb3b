-- Each list's members' history, on the dates that all of them have.
SELECT universe_id, merge_stock_flows.*
FROM read_universes JOIN list_sizes USING (universe_id) JOIN merge_stock_flows USING (ticker)
QUALIFY count(*) OVER (PARTITION BY universe_id, date) = members
