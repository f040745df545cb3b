-- The last 65 bars of every member of a scored list, with that list's signals.
SELECT universe_id, ticker, date, open, high, low, close, volume, signal
FROM read_universes
JOIN ingest_price_bars USING (ticker)
LEFT JOIN unpivot_predictions USING (universe_id, ticker, date)
WHERE universe_id IN (SELECT universe_id FROM unpivot_predictions)
  AND date IN (SELECT date FROM open_days WHERE day_idx >= 0)
