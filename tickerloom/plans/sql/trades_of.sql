-- Each buy in a table of accounts, with its sale if there is one.
SELECT unnest(buy.account), buy.trade_no, buy.date AS entry_date, sale.date AS exit_date,
       buy.open AS entry_price, sale.open AS exit_price, buy.traded AS shares,
       coalesce(sale.exit_reason, 'open') AS exit_reason, sale.bar_no - buy.bar_no AS bars_held,
       buy.traded * (sale.open - buy.open) AS gross_pnl, buy.fee + sale.fee AS fees, gross_pnl - fees AS net_pnl
FROM ledger_of_$table buy
LEFT JOIN ledger_of_$table sale ON sale.account = buy.account AND sale.trade_no = buy.trade_no AND sale.side = 'sell'
WHERE buy.side = 'buy'
