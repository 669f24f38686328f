SELECT amfi_code, strftime(date, '%Y-%m') AS execution_month, avg(nav) AS average_nav
FROM prices
GROUP BY ALL
