SELECT year(transaction_date)::INT AS year, sum(amount) AS total_sip_capital
FROM transactions
WHERE transaction_type = 'SIP' AND year(transaction_date) BETWEEN 2020 AND 2026
GROUP BY ALL
