-- Each list's accounts added up on each of the last 65 sessions.
WITH grid AS (
    SELECT account, unnest((SELECT list(date) FROM open_days WHERE day_idx >= 0)) AS date
    FROM strategies_of_primary_accounts
    GROUP BY account
),
carried AS (
    SELECT account.universe_id, account.strategy, date,
           coalesce(last_value(equity IGNORE NULLS) OVER so_far, 1e7) AS worth,
           last_value(shares IGNORE NULLS) OVER so_far AS held
    FROM grid LEFT JOIN ledger_of_strategies_of_primary_accounts USING (account, date)
    WINDOW so_far AS (PARTITION BY account ORDER BY date)
),
totals AS (
    SELECT universe_id, date, count(*) FILTER (strategy = 'signal') AS accounts,
           count(*) FILTER (strategy = 'signal' AND held > 0) AS invested,
           sum(worth) FILTER (strategy = 'signal') AS equity, sum(worth) FILTER (strategy != 'signal') AS hold_equity
    FROM carried
    GROUP BY universe_id, date
)
SELECT *, 100 * (max(equity) OVER so_far - equity) / max(equity) OVER so_far AS drawdown_pct
FROM totals
WINDOW so_far AS (PARTITION BY universe_id ORDER BY date)
