-- Every valued position with its cash flows and their distance from the valuation date.
SELECT investor_id, amfi_code, market_value, list(DATE '2025-12-31' - transaction_date) AS days_ago,
       list(if(transaction_type = 'Redemption', amount, -amount)) AS cash
FROM transactions JOIN investor_positions USING (investor_id, amfi_code)
WHERE isfinite(units) AND units > 0 AND transaction_date <= DATE '2025-12-31'
  AND market_value IS NOT NULL
GROUP BY ALL
