-- Each ticker's result at each level of fees.
SELECT unnest(account), count(side) AS fills, sum(traded * open) AS turnover, sum(fee) AS fees_paid,
       arg_max(equity, date) AS final_value
FROM ledger_of_fee_accounts
GROUP BY account
