SELECT amfi_code, date, count(*) AS deliveries, min(nav) AS lowest_nav, max(nav) AS highest_nav
FROM nav_history
WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND isfinite(nav) AND nav > 0
GROUP BY amfi_code, date
HAVING count(DISTINCT nav) > 1
