SELECT sub_category,
       CASE WHEN year(date) = 2023 THEN '2023 Bull Run'
            WHEN date BETWEEN '2024-03-01' AND '2024-06-30' THEN '2024 Correction'
            ELSE 'Other' END AS period,
       count(DISTINCT amfi_code) AS fund_count, count(*) AS fund_days,
       avg(rolling_sharpe) AS mean_sharpe, median(rolling_sharpe) AS median_sharpe
FROM rolling_sharpe AS ratios JOIN funds USING (amfi_code)
WHERE rolling_sharpe IS NOT NULL AND sub_category IS NOT NULL
GROUP BY ALL
