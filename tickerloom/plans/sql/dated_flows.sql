-- Every flow delivery with its date text parsed; null if the text is not a valid day.
SELECT * EXCLUDE (date), date AS date_text,
       CASE WHEN regexp_full_match(date, '(19|20)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(date AS DATE)
       END AS date
FROM investor_flows
