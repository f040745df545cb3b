-- The latest delivery of each ticker's bar for each date, with NaN and infinities as null.
SELECT ticker, date, bar_id, volume, trade_count,
       list_filter([COLUMNS('^(open|high|low|close|final_price|value)$')], lambda x: isfinite(x))[1]
FROM price_bars
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
