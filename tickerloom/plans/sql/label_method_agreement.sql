-- How often each two labelling methods agree on each ticker.
SELECT a.ticker, a.method AS method_a, b.method AS method_b, count(*) AS sessions,
       sum(a.label)::BIGINT AS up_a, sum(b.label)::BIGINT AS up_b, sum(a.label * b.label)::BIGINT AS both_up,
       avg((a.label = b.label)::INT) AS agreement
FROM method_labels a JOIN method_labels b ON a.ticker = b.ticker AND a.date = b.date AND a.method < b.method
GROUP BY ALL
