SELECT amfi_code, var_95, avg(r) FILTER (r <= cut_off) AS cvar_95, scheme_name
FROM calendar_returns
JOIN (SELECT amfi_code, quantile_cont(r, 0.05) AS var_95,
             list(r ORDER BY r)[(count(*) - 1) // 20 + 1] AS cut_off
      FROM calendar_returns WHERE r IS NOT NULL GROUP BY amfi_code) USING (amfi_code)
JOIN funds USING (amfi_code)
GROUP BY ALL
