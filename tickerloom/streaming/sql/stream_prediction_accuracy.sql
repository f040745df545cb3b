-- The primary model's accuracy on each date, over all lists.
SELECT date, count(DISTINCT universe_id) AS lists,
       count(label) FILTER (signal IN (0, 1)) AS scored, count(*) - scored AS unscored,
       count(*) FILTER (signal = label) AS correct, correct / nullif(scored, 0) AS accuracy
FROM unpivot_predictions LEFT JOIN stock_labels USING (ticker, date)
GROUP BY date
