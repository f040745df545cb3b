-- The sessions on which the two feeds disagree, each with its first issue.
WITH volumes AS (
    SELECT ticker, date, bar_id, flow_id, volume AS bar_volume,
           individual_buy_vol + corporate_buy_vol AS buy_volume, individual_sell_vol + corporate_sell_vol AS sell_volume
    FROM traded_bars FULL JOIN ingest_flows USING (ticker, date)
)
SELECT ticker, date,
       CASE WHEN flow_id IS NULL THEN 'no_flow'
            WHEN bar_id IS NULL THEN 'no_bar'
            WHEN bar_volume + buy_volume + sell_volume IS NULL THEN 'incomplete'
            WHEN buy_volume != sell_volume THEN 'unbalanced'
            WHEN buy_volume != bar_volume THEN 'volume_mismatch'
       END AS issue,
       bar_volume, buy_volume, sell_volume
FROM volumes
WHERE issue IS NOT NULL AND date IN (SELECT date FROM open_days)
