-- Every day of the study range, with the reasons for being closed and the session number.
WITH flagged AS (
    SELECT date, j_date,
           dayname(date) IN ('Thursday', 'Friday') AS is_weekend,
           date IN (SELECT date FROM holidays) AS is_holiday
    FROM jalali_days
    WHERE date BETWEEN DATE '2022-06-01' AND DATE '2023-12-15'
)
SELECT *,
       NOT is_weekend AND NOT is_holiday AS is_session,
       CASE WHEN is_session THEN count_if(is_session) OVER (ORDER BY date) - 1 END::INT AS session_idx
FROM flagged
