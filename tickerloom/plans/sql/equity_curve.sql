-- Each ticker's account after every bar.
SELECT account.ticker, date, close, shares, cash, equity, daily_return, drawdown_pct FROM ledger_of_signal_accounts
