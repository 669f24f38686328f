SELECT (3 - grouping(year) - grouping(category) - grouping(fund_house))::INT AS depth,
       year, category, fund_house, count(*) AS transaction_count,
       count(DISTINCT investor_id) AS investor_count,
       sum(if(transaction_type = 'Redemption', 0, amount)) AS purchases,
       sum(if(transaction_type = 'Redemption', amount, 0)) AS redemptions
FROM (SELECT *, year(transaction_date)::INT AS year FROM transactions)
JOIN load_dim_fund USING (amfi_code)
WHERE year BETWEEN 2020 AND 2026
GROUP BY ROLLUP (year, category, fund_house)
HAVING count(*) > 0
