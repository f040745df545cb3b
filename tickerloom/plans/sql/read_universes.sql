-- The members of each ticker list, numbered in file order and in code-point order.
WITH entries AS (
    SELECT universe_id,
           trim(unnest(string_split(content, ',')), E' \t\r\n') AS ticker,
           generate_subscripts(string_split(content, ','), 1) AS place
    FROM universes
)
SELECT universe_id, ticker,
       (row_number() OVER (PARTITION BY universe_id ORDER BY min(place)) - 1)::INT AS position,
       (row_number() OVER (PARTITION BY universe_id ORDER BY ticker) - 1)::INT AS axis_position
FROM entries
WHERE ticker != ''
GROUP BY universe_id, ticker
