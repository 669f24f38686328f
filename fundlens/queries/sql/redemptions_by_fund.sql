SELECT amfi_code, sum(amount) AS total_liquidation_outflows
FROM transactions
WHERE transaction_type = 'Redemption'
GROUP BY ALL
