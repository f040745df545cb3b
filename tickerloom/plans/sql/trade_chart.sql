-- Each bar with its signal, any fill, and the account after it.
SELECT account.ticker, date, open, close, signal, side, nullif(traded, 0) AS traded, cash, equity
FROM ledger_of_signal_accounts
