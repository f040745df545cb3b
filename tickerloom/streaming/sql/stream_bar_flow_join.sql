-- Each session's latest bar with its latest flows.
SELECT ticker, date, bar_id, flow_id, close, volume,
       individual_buy_vol, individual_sell_vol, individual_ownership_change
FROM traded_bars JOIN ingest_flows USING (ticker, date)
