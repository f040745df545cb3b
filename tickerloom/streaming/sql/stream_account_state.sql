-- Each ticker's account after its last bar.
SELECT account.ticker, date AS last_date, shares, cash, equity,
       count(side) OVER whole AS fills, max(drawdown_pct) OVER whole AS max_drawdown_pct,
       CASE WHEN shares = 0 AND signal = 1 THEN 'buy'
            WHEN shares > 0 AND signal = 0 THEN 'sell'
            ELSE 'none'
       END AS pending
FROM ledger_of_signal_accounts
WINDOW whole AS (PARTITION BY account)
QUALIFY date = max(date) OVER whole
