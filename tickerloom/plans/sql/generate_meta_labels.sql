-- The meta-model's training set.
SELECT universe_id, ticker, date, volume_rate, high_rate, low_rate, open_rate, earning_rate, COLUMNS('_(buy|sell)_'),
       signal, label, if(signal = 1 AND label = 1, 1, 0) AS meta_label
FROM attach_predictions JOIN merge_stock_flows USING (ticker, date)
