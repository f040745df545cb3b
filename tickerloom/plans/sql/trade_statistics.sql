-- A summary of each ticker's closed trades.
WITH losses AS (
    SELECT ticker, trade_no - row_number() OVER (PARTITION BY ticker ORDER BY trade_no) AS run
    FROM trade_pnl
    WHERE net_pnl < 0
),
streaks AS (SELECT ticker, count(*) AS length FROM losses GROUP BY ticker, run),
closed AS (SELECT ticker, net_pnl AS pnl, bars_held FROM trade_pnl)
SELECT ticker, count(*) AS trades, count(*) FILTER (pnl > 0) AS wins, wins / trades AS win_rate,
       sum(pnl) AS net_pnl, max(pnl) AS best_trade, min(pnl) AS worst_trade,
       coalesce(sum(pnl) FILTER (pnl > 0), 0) / sum(-pnl) FILTER (pnl < 0) AS profit_factor,
       avg(bars_held) AS mean_bars_held,
       (SELECT coalesce(max(length), 0) FROM streaks WHERE streaks.ticker = closed.ticker) AS longest_losing_streak
FROM closed
GROUP BY ticker
