-- The bars that landed for each day of the study range, and the listed tickers that they cover.
WITH listed AS (SELECT DISTINCT ticker AS listed_ticker FROM read_universes)
SELECT date, is_session, count(bar_id) AS landed_rows, count(DISTINCT ticker) AS tickers,
       count(DISTINCT listed_ticker) AS listed_tickers,
       (SELECT count(*) FROM listed) - count(DISTINCT listed_ticker) AS missing_tickers
FROM trading_calendar LEFT JOIN price_bars USING (date) LEFT JOIN listed ON ticker = listed_ticker
GROUP BY date, is_session
