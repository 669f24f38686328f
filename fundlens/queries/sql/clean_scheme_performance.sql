SELECT amfi_code, scheme_name, returns[1] AS return_1y, returns[2] AS return_3y,
       returns[3] AS return_5y, expense_ratio,
       if(expense_ratio < 0.1 OR expense_ratio > 2.5, 1, 0) AS expense_ratio_anomaly
FROM (SELECT *, if(isfinite(expense_ratio_pct), expense_ratio_pct, NULL) AS expense_ratio,
             [if(isfinite(number), number, 0) FOR number IN
                 [try_cast(trim(text, E' \t\r\n') AS DOUBLE)
                  FOR text IN [return_1yr_pct, return_3yr_pct, return_5yr_pct]]] AS returns
      FROM scheme_performance)
