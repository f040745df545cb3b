-- The latest flows of each listed ticker and day, with NaN and infinities as null.
SELECT ticker, date, flow_id, list_filter([COLUMNS('^(individual|corporate)_')], lambda x: isfinite(x))[1]
FROM dated_flows
WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM read_universes)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, flow_id DESC) = 1
