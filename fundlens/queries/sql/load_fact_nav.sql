SELECT (amfi_code || strftime(date, '%Y%m%d'))::BIGINT AS nav_id, amfi_code, date AS date_key, nav
FROM prices
