-- The stacked history with each index's features beside it, on the dates that all three indexes have.
WITH by_index AS (SELECT * EXCLUDE (j_date, volume_rate, label_next) FROM index_features),
cwi AS (SELECT date, COLUMNS('volume|.*_rate|label') AS '\0_cwi' FROM by_index WHERE index_code = 'CWI'),
ewi AS (SELECT date, COLUMNS('volume|.*_rate|label') AS '\0_ewi' FROM by_index WHERE index_code = 'EWI'),
mkt2i AS (SELECT date, COLUMNS('volume|.*_rate|label') AS '\0_mkt2i' FROM by_index WHERE index_code = 'MKT2I')
SELECT * FROM merge_stock_flows JOIN cwi USING (date) JOIN ewi USING (date) JOIN mkt2i USING (date)
