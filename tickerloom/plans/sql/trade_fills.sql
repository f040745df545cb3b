-- Every buy and sell.
SELECT account.ticker, date, trade_no, side, open AS price, traded AS shares, fee, cash AS cash_after
FROM ledger_of_signal_accounts
WHERE side IS NOT NULL
