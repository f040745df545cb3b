-- The exported table holds the stacked history unchanged.
SELECT * FROM merge_stock_flows
