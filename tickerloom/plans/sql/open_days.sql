-- The sessions. day_idx numbers the last 65 from 0 and is negative before them.
SELECT date, j_date, session_idx, (65 - row_number() OVER (ORDER BY date DESC))::INT AS day_idx
FROM trading_calendar
WHERE is_session
