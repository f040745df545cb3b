-- Each account of a table twice: following its signals, and buying on the first bar to hold.
SELECT * REPLACE (struct_insert(account, strategy := 'signal') AS account) FROM $table
UNION ALL
SELECT * REPLACE (
    struct_insert(account, strategy := 'buy_and_hold') AS account,
    CASE WHEN date = min(date) OVER (PARTITION BY account) THEN 1 END AS signal
)
FROM $table
