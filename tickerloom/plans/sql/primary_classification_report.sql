-- The primary model's scores on each list, per class and on average.
WITH compared AS (
    SELECT universe_id, signal, label, unnest([0, 1]) AS class
    FROM unpivot_predictions JOIN stock_labels USING (ticker, date)
    WHERE signal IN (0, 1)
),
classes AS (
    SELECT universe_id, class::VARCHAR AS row_name,
           count(*) FILTER (label = class) AS support, count(*) FILTER (signal = class) AS predicted,
           count(*) FILTER (label = class AND signal = class) AS correct,
           correct / greatest(predicted, 1) AS "precision", correct / greatest(support, 1) AS recall,
           2 * correct / (predicted + support) AS f1, avg((signal = label)::INT) AS accuracy
    FROM compared
    GROUP BY universe_id, class
    HAVING support + predicted > 0
),
weighted AS (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, support]) AS weight FROM classes)
SELECT * FROM classes
UNION ALL
SELECT universe_id, mean, sum(COLUMNS('support|predicted|correct'))::BIGINT,
       sum(weight * COLUMNS('precision|recall|f1')) / sum(weight), max(accuracy)
FROM weighted
GROUP BY universe_id, mean
