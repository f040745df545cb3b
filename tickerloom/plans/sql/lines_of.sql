-- The non-empty lines of a table's CSV files, split into unquoted fields, which are null if the quoting is broken.
WITH files AS (
    SELECT file_name,
           list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line != '') AS lines
    FROM $table
    WHERE ends_with(file_name, '.csv')
),
split AS (SELECT file_name, unnest(lines) || ',' AS line, generate_subscripts(lines, 1) AS line_no FROM files)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+') THEN [
           if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM split
