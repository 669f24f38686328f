SELECT transaction_id, investor_id, transaction_date,
       lag(transaction_date) OVER (PARTITION BY investor_id
                                   ORDER BY transaction_date, transaction_id) AS prev_date,
       (transaction_date - prev_date)::INT AS gap_days
FROM dated_sips
