-- The primary model's signals and the buy-and-hold benchmark, per list and ticker.
SELECT * FROM report_of_strategies_of_primary_accounts
