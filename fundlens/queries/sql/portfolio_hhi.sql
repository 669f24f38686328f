SELECT amfi_code, portfolio_date, sum(pow(weight_pct / 100, 2)) AS hhi_score, scheme_name
FROM holdings JOIN funds USING (amfi_code)
GROUP BY ALL
