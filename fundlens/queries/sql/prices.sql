-- The valid price fetched last for each fund and day.
SELECT amfi_code, date, nav
FROM nav_history
WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND isfinite(nav) AND nav > 0
QUALIFY row_number() OVER (PARTITION BY amfi_code, date ORDER BY fetched_at DESC, nav DESC) = 1
