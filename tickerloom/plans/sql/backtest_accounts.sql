-- The three strategies' accounts of each ticker in the signal downloads.
SELECT * FROM strategies_of_signal_file_accounts
UNION ALL
SELECT * REPLACE (struct_insert(account, strategy := 'barriers') AS account, 5 AS stop_pct, 10 AS take_pct)
FROM signal_file_accounts
