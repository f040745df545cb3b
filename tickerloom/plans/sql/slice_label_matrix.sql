-- Row 2 and column 65, or else the last column, of each label matrix.
WITH slices AS (
    SELECT *, 'day' AS slice_kind, unnest(range(len(y))) AS place FROM export_model_inputs WHERE day_pos = 2
    UNION ALL SELECT *, 'ticker', least(65, len(y) - 1) FROM export_model_inputs
)
SELECT universe_id, slice_kind, day_pos, place::INT AS axis_position, date,
       tickers[place + 1] AS ticker, y[place + 1] AS label
FROM slices
