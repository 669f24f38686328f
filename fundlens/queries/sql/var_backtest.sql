SELECT amfi_code, year, prior_var_95, count(*) AS return_days,
       count(*) FILTER (r < prior_var_95) AS breaches, breaches / return_days AS breach_rate
FROM (SELECT *, year(date)::INT AS year FROM calendar_returns)
JOIN (SELECT amfi_code, year(date)::INT + 1 AS year, quantile_cont(r, 0.05) AS prior_var_95
      FROM calendar_returns GROUP BY ALL HAVING count(r) >= 90) USING (amfi_code, year)
GROUP BY amfi_code, year, prior_var_95
