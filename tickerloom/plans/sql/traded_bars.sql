-- The current bars of listed tickers on sessions.
SELECT *
FROM current_bars
WHERE ticker IN (SELECT ticker FROM read_universes) AND date IN (SELECT date FROM open_days)
