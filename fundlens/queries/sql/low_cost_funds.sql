SELECT DISTINCT amfi_code, expense_ratio_pct AS expense_ratio
FROM scheme_performance
WHERE isfinite(expense_ratio_pct) AND expense_ratio_pct < 1
