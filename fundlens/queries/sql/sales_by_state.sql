SELECT state, sum(amount) AS geographical_gross_sales, count(*) AS velocity
FROM transactions
GROUP BY ALL
