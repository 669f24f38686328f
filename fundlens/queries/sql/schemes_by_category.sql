SELECT category, count(*) AS unique_schemes_count
FROM load_dim_fund
GROUP BY ALL
