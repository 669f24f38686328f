-- The highest readable price per fund and day of the current fetches.
SELECT scheme_code AS amfi_code,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d\d?-\d\d?-\d{4}') THEN try_strptime(day, '%d-%m-%Y')
       END::DATE AS date,
       max(try_cast(price AS DOUBLE)) AS nav
FROM (SELECT scheme_code, trim(date, E' \t\r\n') AS day, trim(nav, E' \t\r\n') AS price
      FROM ingest_nav_payloads)
WHERE regexp_full_match(price, '\+?[0-9.]+')
GROUP BY ALL
HAVING date IS NOT NULL AND nav > 0
