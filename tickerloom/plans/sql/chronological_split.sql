-- Training, evaluation and test periods, counted back from each ticker's last session.
SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date DESC)::INT AS sessions_from_end,
       CASE WHEN sessions_from_end BETWEEN 96 AND 275 THEN 'train'
            WHEN sessions_from_end BETWEEN 66 AND 95 THEN 'evaluation'
            WHEN sessions_from_end BETWEEN 36 AND 65 THEN 'test'
            ELSE 'unused'
       END AS split,
       label
FROM merge_stock_flows
