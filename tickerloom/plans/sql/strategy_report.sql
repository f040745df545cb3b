-- Each ticker's signals and its buy-and-hold benchmark.
SELECT * FROM report_of_strategies_of_signal_accounts
