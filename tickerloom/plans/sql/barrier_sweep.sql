-- Each ticker's result under each pair of barriers.
SELECT unnest(account), count(*) FILTER (side = 'buy') AS buys,
       count(*) FILTER (exit_reason = 'stop_loss') AS stops, count(*) FILTER (exit_reason = 'take_profit') AS takes,
       arg_max(equity, date) AS final_value, max(drawdown_pct) AS max_drawdown_pct
FROM ledger_of_barrier_accounts
GROUP BY account
