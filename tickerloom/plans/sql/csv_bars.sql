-- The lines after each header, with the wanted fields as text and whether the line is accepted.
WITH headers AS (SELECT file_name, fields AS header FROM lines_of_landed_files WHERE line_no = 1),
picked AS (
    SELECT file_name, len(fields) = len(header) AS fits,
           [nullif(fields[list_position(header, wanted)], '')
            FOR wanted IN ['Date', 'Open', 'High', 'Low', 'Close', 'Final', 'Volume', 'Name']] AS cells
    FROM lines_of_landed_files JOIN headers USING (file_name)
    WHERE line_no > 1
)
SELECT file_name, cells, coalesce(
    fits
    AND regexp_full_match(cells[1], '(19|20)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') AND try_cast(cells[1] AS DATE) IS NOT NULL
    AND list_bool_and([price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') FOR price IN cells[2:6]])
    AND (cells[7] IS NULL
         OR regexp_full_match(cells[7], '-?[0-9]+(\.0+)?') AND try_cast(cells[7] AS BIGINT) IS NOT NULL),
    false
) AS is_accepted
FROM picked
