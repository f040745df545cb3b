-- The class balance of each ticker's last 35 labels.
WITH recent AS (SELECT * FROM stock_labels QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 35)
SELECT ticker, label, count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS share
FROM recent
GROUP BY ticker, label
