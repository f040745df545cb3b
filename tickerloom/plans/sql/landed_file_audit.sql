-- Each landed file's status, line counts and missing columns.
WITH counts AS (
    SELECT file_name, count(*) FILTER (is_accepted) AS accepted, count(*) FILTER (NOT is_accepted) AS rejected
    FROM landed_files LEFT JOIN csv_bars USING (file_name)
    GROUP BY file_name
),
headers AS (
    SELECT file_name,
           [wanted FOR wanted IN ['Date', 'Open', 'High', 'Low', 'Close', 'Final', 'Volume', 'Name']
            IF list_position(fields, wanted) IS NULL] AS missing_columns
    FROM lines_of_landed_files
    WHERE line_no = 1
)
SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'skipped'
            WHEN accepted + rejected = 0 THEN 'empty'
            WHEN rejected > 0 THEN 'damaged'
            ELSE 'clean'
       END AS status,
       accepted, rejected, missing_columns
FROM counts LEFT JOIN headers USING (file_name)
