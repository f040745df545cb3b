-- One account per ticker on the standard terms, with its current, usable signal bars.
SELECT {'ticker': ticker} AS account, date, open, close, signal,
       1e0 AS fee_scale, NULL::INT AS stop_pct, NULL::INT AS take_pct
FROM signal_bars
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY written_at DESC, signal_id DESC) = 1
    AND isfinite(open) AND isfinite(close) AND open > 0 AND close > 0
