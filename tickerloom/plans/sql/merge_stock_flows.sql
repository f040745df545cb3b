-- The stacked history: price features beside scaled flows.
SELECT * FROM stock_features JOIN flow_features USING (ticker, date)
