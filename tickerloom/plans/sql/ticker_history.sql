-- The series of the ticker that most lists hold.
WITH favourite AS (
    SELECT ticker FROM read_universes
    WHERE ticker IN (SELECT ticker FROM stock_features)
    GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1
)
SELECT ticker, date, row_number() OVER (ORDER BY date DESC)::INT AS sessions_from_end,
       close, volume, earning_rate, label
FROM stock_features JOIN favourite USING (ticker)
