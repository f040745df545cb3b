-- The predicted signals by list, ticker and date.
SELECT universe_id, ticker, date, day_idx, signals[axis_position + 1] AS signal
FROM current_predictions JOIN read_universes USING (universe_id)
