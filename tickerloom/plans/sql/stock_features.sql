-- Filled rates, scaled volume, smoothed close and the moving-average label of each ticker and session.
SELECT ticker, date, j_date, open, high, low, close, final_price, volume, is_filled,
       coalesce(last_value(COLUMNS('prev_price|_rate') IGNORE NULLS) OVER earlier,
                last_value(COLUMNS('prev_price|_rate') IGNORE NULLS) OVER later),
       CASE WHEN min(volume) OVER whole = max(volume) OVER whole THEN 0
            ELSE (volume - avg(volume) OVER whole) / stddev_pop(volume) OVER whole
       END AS volume_rate,
       smooth_close, stock_labels.label
FROM unfilled_rates JOIN label_fourier USING (ticker, date) JOIN stock_labels USING (ticker, date)
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING),
       later AS (PARTITION BY ticker ORDER BY date DESC ROWS UNBOUNDED PRECEDING),
       whole AS (PARTITION BY ticker)
