-- The profit of every closed trade.
SELECT * EXCLUDE (exit_reason) FROM trades_of_signal_accounts WHERE exit_date IS NOT NULL
