-- One account per list and ticker, following the primary model.
SELECT {'universe_id': universe_id, 'ticker': ticker} AS account, date, open, close, signal,
       1e0 AS fee_scale, NULL::INT AS stop_pct, NULL::INT AS take_pct
FROM attach_predictions
WHERE open > 0 AND close > 0
