-- Stocks and indexes as series of one table.
SELECT 'stock' AS kind, ticker AS series, date, j_date, close, smooth_close, volume, COLUMNS('_rate'), label
FROM stock_features
UNION ALL BY NAME
SELECT 'index' AS kind, index_code AS series, date, j_date, volume, COLUMNS('_rate'), label
FROM index_features
