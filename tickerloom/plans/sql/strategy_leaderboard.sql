-- The ten tickers of each list on which the primary signals beat buy-and-hold by most.
WITH compared AS (
    SELECT universe_id, ticker, followed.total_return AS signal_return, held.total_return AS hold_return,
           if(abs(signal_return - hold_return) <= 1e-9, 0, signal_return - hold_return) AS excess_return
    FROM primary_strategy_report followed JOIN primary_strategy_report held USING (universe_id, ticker)
    WHERE followed.strategy = 'signal' AND held.strategy = 'buy_and_hold'
)
SELECT universe_id, row_number() OVER (PARTITION BY universe_id ORDER BY excess_return DESC, ticker)::INT AS place,
       ticker, signal_return, hold_return, excess_return
FROM compared
QUALIFY place <= 10
