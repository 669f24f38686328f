SELECT amfi_code, min(drawdown) AS max_drawdown,
       if(count(*) > 1, first(date ORDER BY drawdown, date), NULL) AS trough_date
FROM running_drawdown
GROUP BY amfi_code
