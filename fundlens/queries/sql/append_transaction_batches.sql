SELECT year(make_timestamp(epoch_us(received_at)))::INT AS batch_year, count(*) AS rows_received,
       count(DISTINCT transaction_id) FILTER (isfinite(amount_inr) AND amount_inr > 0) AS rows_added,
       (sum(rows_added) OVER (ORDER BY batch_year))::BIGINT AS rows_stored
FROM investor_transactions
GROUP BY batch_year
