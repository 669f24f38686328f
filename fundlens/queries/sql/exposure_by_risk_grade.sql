SELECT risk_grade, count(*) AS transaction_count, sum(amount) AS pooled_capital
FROM transactions JOIN load_dim_fund USING (amfi_code)
GROUP BY ALL
