SELECT DISTINCT amfi_code, return_5y
FROM clean_scheme_performance
ORDER BY return_5y DESC, amfi_code
LIMIT 5
