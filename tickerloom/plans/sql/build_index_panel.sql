-- Each list's members' history with the indexes' features, on the dates that all members and all indexes have.
SELECT universe_id, merge_index_features.*
FROM read_universes JOIN list_sizes USING (universe_id) JOIN merge_index_features USING (ticker)
QUALIFY count(*) OVER (PARTITION BY universe_id, date) = members
