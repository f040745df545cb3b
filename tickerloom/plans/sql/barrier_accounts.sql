-- One account per ticker and pair of stop-loss and take-profit percentages.
WITH stops AS (SELECT * REPLACE (unnest([2, 5, 10]) AS stop_pct) FROM signal_accounts),
pairs AS (SELECT * REPLACE (unnest([5, 10, 20]) AS take_pct) FROM stops)
SELECT * REPLACE (struct_insert(account, stop_pct := stop_pct, take_pct := take_pct) AS account) FROM pairs
