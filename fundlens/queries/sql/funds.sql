-- Each fund of the master once.
SELECT DISTINCT
       * REPLACE (if(isfinite(expense_ratio_pct), expense_ratio_pct, NULL) AS expense_ratio_pct)
FROM fund_master
