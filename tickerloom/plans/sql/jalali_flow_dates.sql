-- Each flow delivery's date in both calendars, and whether the exchange was closed.
SELECT DISTINCT flow_id, date_text, date, j_date,
       dayname(date) IN ('Thursday', 'Friday') OR date IN (SELECT date FROM holidays) AS is_closed
FROM dated_flows LEFT JOIN jalali_days USING (date)
