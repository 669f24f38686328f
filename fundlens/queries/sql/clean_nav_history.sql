SELECT amfi_code, days.date, nav
FROM (SELECT amfi_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM prices GROUP BY amfi_code) days
ASOF JOIN prices USING (amfi_code, date)
