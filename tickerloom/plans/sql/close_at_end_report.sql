-- The strategy report with open positions sold at the last open.
SELECT * FROM report_of_closing_accounts
