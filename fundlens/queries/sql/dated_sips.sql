-- The SIP payments with an investor and a date.
SELECT *, date_trunc('month', transaction_date)::DATE AS month_start
FROM transactions
WHERE transaction_type = 'SIP' AND investor_id IS NOT NULL AND transaction_date IS NOT NULL
