-- One account per ticker and level of fees.
WITH levels AS (SELECT *, unnest([0, 50, 100, 200]) AS fee_pct FROM signal_accounts)
SELECT * REPLACE (struct_insert(account, fee_pct := fee_pct) AS account, fee_pct / 100 AS fee_scale) FROM levels
