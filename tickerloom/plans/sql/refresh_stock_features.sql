-- The stock features, marking the tickers that had a session's bar delivered after the study range.
SELECT *, ticker IN (
    SELECT ticker FROM price_bars JOIN open_days USING (date) WHERE fetched_at >= TIMESTAMP '2023-12-16'
) AS refreshed
FROM stock_features
