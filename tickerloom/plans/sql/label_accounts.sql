-- One account per ticker and labelling method, with the label as its signal.
SELECT {'ticker': ticker, 'method': method} AS account, date, open, close, label AS signal,
       1e0 AS fee_scale, NULL::INT AS stop_pct, NULL::INT AS take_pct
FROM ingest_price_bars JOIN method_labels USING (ticker, date)
