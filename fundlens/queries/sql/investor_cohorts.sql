SELECT first_tx_year, avg(amount) FILTER (transaction_type = 'SIP') AS avg_sip_amount,
       sum(amount) AS total_invested
FROM (SELECT *, year(min(transaction_date) OVER (PARTITION BY investor_id))::INT AS first_tx_year
      FROM transactions WHERE investor_id IS NOT NULL)
WHERE first_tx_year IS NOT NULL
GROUP BY first_tx_year
