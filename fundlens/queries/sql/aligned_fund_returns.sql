SELECT amfi_code, date, nav, daily_return, nifty_return, gilt_return
FROM running_drawdown JOIN benchmark_matrix USING (date)
WHERE daily_return IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY amfi_code) >= 10
