-- The stacked CSV bars, summarised by date.
SELECT date, count(*) AS bars, count(DISTINCT ticker) AS tickers, count(close) AS priced_bars
FROM stack_landed_files
GROUP BY date
