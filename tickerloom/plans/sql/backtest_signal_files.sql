-- The standard measures of each backtested account, with the number and the profit of its closed trades.
WITH profits AS (
    SELECT ticker, strategy, count(exit_date) AS closed, sum(gross_pnl) AS gross, sum(net_pnl) AS net
    FROM trades_of_backtest_accounts
    GROUP BY ALL
)
SELECT ticker, strategy, bars, buys, coalesce(closed, 0) AS closed_trades, coalesce(gross, 0) AS gross_pnl,
       coalesce(net, 0) AS net_pnl, final_value, sharpe, total_return, annual_return, max_drawdown_pct
FROM report_of_backtest_accounts LEFT JOIN profits USING (ticker, strategy)
