SELECT DISTINCT amfi_code, aum_crore::DOUBLE AS aum_amount
FROM scheme_performance
WHERE aum_crore IS NOT NULL
ORDER BY aum_amount DESC, amfi_code
LIMIT 5
