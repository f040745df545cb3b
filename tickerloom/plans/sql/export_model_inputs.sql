-- Each panel as one row of arrays per date, in the code-point order of its tickers.
WITH cells AS (
    SELECT universe_id, date, ticker, label,
           [volume_rate, high_rate, low_rate, open_rate, earning_rate, *COLUMNS('_(buy|sell)_')] AS features
    FROM build_panel
)
SELECT universe_id, date, (row_number() OVER (PARTITION BY universe_id ORDER BY date) - 1)::INT AS day_pos,
       list(ticker ORDER BY ticker) AS tickers, list(features ORDER BY ticker) AS x, list(label ORDER BY ticker) AS y
FROM cells
GROUP BY universe_id, date
