-- The number of members of each list that has any.
SELECT universe_id, count(*) AS members FROM read_universes GROUP BY universe_id
