-- The primary model's hits and misses on each ticker, over all lists.
SELECT ticker, count(DISTINCT universe_id) AS lists,
       count(*) FILTER (signal = 1 AND label = 1) AS true_up,
       count(*) FILTER (signal = 1 AND label = 0) AS false_up,
       count(*) FILTER (signal = 0 AND label = 0) AS true_down,
       count(*) FILTER (signal = 0 AND label = 1) AS false_down,
       count(*) FILTER (signal IS NULL OR signal NOT IN (0, 1)) AS unscored,
       (true_up + true_down) / nullif(count(*) - unscored, 0) AS accuracy,
       true_up / nullif(true_up + false_up, 0) AS up_precision
FROM unpivot_predictions JOIN stock_labels USING (ticker, date)
GROUP BY ticker
