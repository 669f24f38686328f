-- Every fund that an investor ever bought, and whether the suggestion model may know of it.
SELECT investor_id, amfi_code, min(transaction_date) <= DATE '2025-06-30' AS known
FROM transactions
WHERE transaction_type <> 'Redemption'
  AND investor_id IS NOT NULL AND amfi_code IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
