-- The latest valid prediction of each list and day.
SELECT universe_id, day_idx, date, prediction_id, signals
FROM predictions JOIN list_sizes USING (universe_id) JOIN open_days USING (day_idx)
WHERE day_idx BETWEEN 0 AND 64 AND len(signals) = members
QUALIFY row_number() OVER (PARTITION BY universe_id, day_idx ORDER BY produced_at DESC, prediction_id DESC) = 1
