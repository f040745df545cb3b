-- Signal, label and meta-label without each series' last ten sessions.
SELECT universe_id, ticker, date, signal, label, meta_label
FROM generate_meta_labels
QUALIFY row_number() OVER (PARTITION BY universe_id, ticker ORDER BY date DESC) > 10
