-- The latest bar of the overall, equal-weight and second-market index on each day of the study range.
WITH parsed AS (
    SELECT * EXCLUDE (j_date), try_cast(string_split(j_date, '-') AS BIGINT[]) AS parts
    FROM index_bars
    WHERE index_code IN ('CWI', 'EWI', 'MKT2I') AND regexp_full_match(j_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
)
SELECT index_code, date, j_date,
       CASE index_code
           WHEN 'CWI' THEN 'شاخص کل'
           WHEN 'EWI' THEN 'شاخص کل هم‌وزن'
           WHEN 'MKT2I' THEN 'شاخص بازار دوم'
       END AS ticker,
       list_filter([COLUMNS('open|high|low|close')], lambda x: isfinite(x))[1], volume
FROM parsed JOIN jalali_days ON parts = [y, m, d]
WHERE date IN (SELECT date FROM trading_calendar)
QUALIFY row_number() OVER (PARTITION BY index_code, date ORDER BY fetched_at DESC, index_bar_id DESC) = 1
