-- The trades under a 5% stop-loss and a 10% take-profit.
SELECT ticker, trade_no, entry_date, exit_date, entry_price, exit_price, shares, exit_reason, net_pnl
FROM trades_of_barrier_accounts
WHERE stop_pct = 5 AND take_pct = 10
