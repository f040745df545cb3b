-- The account after each usable bar of a table of accounts, stepping through the bars one at a time.
-- The table has a struct "account", the bars with their signal, and the terms fee_scale, stop_pct and take_pct.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY date) AS bar_no
    FROM $table
    WHERE isfinite(open) AND isfinite(close) AND open > 0 AND close > 0
),
steps AS (
    SELECT account, bar_no, date, open, close, signal, NULL::VARCHAR AS side, NULL::VARCHAR AS exit_reason,
           0::BIGINT AS traded, 0e0 AS fee, 0::BIGINT AS shares, 1e7 AS cash, 0 AS trade_no, 0e0 AS entry_price,
           false AS blocked
    FROM numbered
    WHERE bar_no = 1
    UNION ALL
    SELECT account, bar_no, date, open, close, signal, side, reason, traded, fee,
           CASE side WHEN 'buy' THEN traded WHEN 'sell' THEN 0 ELSE shares END,
           CASE side WHEN 'buy' THEN cash - (traded * open + fee) ELSE cash + (traded * open - fee) END,
           trade_no + if(side = 'buy', 1, 0), if(side = 'buy', open, entry_price), blocked
    FROM (
        SELECT bar.account, bar.bar_no, bar.date, bar.open, bar.close, bar.signal,
               was.shares, was.cash, was.trade_no, was.entry_price,
               floor(0.95e0 * was.cash / was.close)::BIGINT AS wanted,
               wanted * bar.open * (0.00464e0 * fee_scale) AS buy_fee,
               CASE WHEN was.shares = 0 THEN NULL
                    WHEN 100 * was.close <= (100 - stop_pct) * was.entry_price THEN 'stop_loss'
                    WHEN 100 * was.close >= (100 + take_pct) * was.entry_price THEN 'take_profit'
                    WHEN was.signal = 0 THEN 'signal'
               END AS reason,
               was.shares = 0 AND was.signal = 1 AND NOT was.blocked
                   AND wanted > 0 AND wanted * bar.open + buy_fee <= was.cash AS buys,
               CASE WHEN buys THEN 'buy' WHEN reason IS NOT NULL THEN 'sell' END AS side,
               CASE WHEN buys THEN wanted WHEN reason IS NOT NULL THEN was.shares ELSE 0 END AS traded,
               CASE WHEN buys THEN buy_fee
                    WHEN reason IS NOT NULL THEN was.shares * bar.open * (0.00544e0 * fee_scale)
                    ELSE 0
               END AS fee,
               was.signal IS DISTINCT FROM 0 AND (was.blocked OR reason IS NOT NULL) AS blocked
        FROM steps was JOIN numbered bar ON bar.account = was.account AND bar.bar_no = was.bar_no + 1
    )
),
valued AS (SELECT *, cash + shares * close AS equity FROM steps)
SELECT *, coalesce(equity / lag(equity) OVER so_far - 1, 0) AS daily_return,
       100 * (max(equity) OVER so_far - equity) / max(equity) OVER so_far AS drawdown_pct
FROM valued
WINDOW so_far AS (PARTITION BY account ORDER BY date)
