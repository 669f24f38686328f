SELECT amfi_code, date, list_avg(recent) AS rolling_mean,
       if(list_min(recent) = list_max(recent), 0, list_stddev_samp(recent)) AS rolling_std,
       (rolling_mean - 0.065e0 / 252) / nullif(rolling_std, 0) * sqrt(252) AS rolling_sharpe
FROM (SELECT amfi_code, date, if(count(r) OVER frame = 90, list(r) OVER frame, NULL) AS recent
      FROM calendar_returns
      WINDOW frame AS (PARTITION BY amfi_code ORDER BY date ROWS 89 PRECEDING))
