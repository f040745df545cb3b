-- One account per ticker on the standard terms, with the latest accepted line of each day in the signal downloads.
WITH headers AS (SELECT file_name, fields AS header FROM lines_of_landed_feeds WHERE line_no = 1),
picked AS (
    SELECT file_name, landed_at, line_no,
           [nullif(fields[list_position(header, wanted)], '')
            FOR wanted IN ['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'signal']] AS cells
    FROM lines_of_landed_feeds JOIN headers USING (file_name) JOIN landed_feeds USING (file_name)
    WHERE starts_with(file_name, 'signals/') AND line_no > 1 AND len(fields) = len(header)
)
SELECT {'ticker': string_split(file_name, '/')[-1][:-5]} AS account, try_cast(cells[1] AS DATE) AS date,
       try_cast(cells[2] AS DOUBLE) AS open, try_cast(cells[5] AS DOUBLE) AS close, try_cast(cells[7] AS INT) AS signal,
       1e0 AS fee_scale, NULL::INT AS stop_pct, NULL::INT AS take_pct
FROM picked
WHERE regexp_full_match(cells[1], '(19|20)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') AND date IS NOT NULL
    AND list_bool_and([price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') FOR price IN cells[2:5]])
    AND list_bool_and([whole IS NULL OR regexp_full_match(whole, '-?[0-9]+(\.0+)?') FOR whole IN cells[6:7]])
    AND (cells[6] IS NULL OR try_cast(cells[6] AS BIGINT) IS NOT NULL) AND (cells[7] IS NULL OR signal IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY account, date ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
    AND open > 0 AND close > 0
