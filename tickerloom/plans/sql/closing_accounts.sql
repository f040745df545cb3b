-- Both strategies' accounts with a signal 0 on the second-to-last bar.
SELECT * REPLACE (if(row_number() OVER (PARTITION BY account ORDER BY date DESC) = 2, 0, signal) AS signal)
FROM strategies_of_signal_accounts
