-- One return per fund and calendar day; null on the first.
SELECT amfi_code, date, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS r
FROM clean_nav_history
