-- The standard measures of each account in a table of accounts.
SELECT unnest(account), count(*) AS bars, count(*) FILTER (side = 'buy') AS buys, arg_max(equity, date) AS final_value,
       CASE WHEN min(daily_return) < max(daily_return)
            THEN (avg(daily_return) - (pow(1.01e0, 1 / 252) - 1)) / stddev_pop(daily_return)
       END AS sharpe,
       ln(final_value / 1e7) AS total_return, exp(252 * total_return / bars) - 1 AS annual_return,
       max(drawdown_pct) AS max_drawdown_pct
FROM ledger_of_$table
GROUP BY account
