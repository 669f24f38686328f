WITH changes AS (
    SELECT line.* EXCLUDE (file_id, line_no)
    FROM conform_transaction_files AS line JOIN transaction_files USING (file_id)
    WHERE transaction_id IS NOT NULL AND transaction_type IN ('SIP', 'Lumpsum', 'Redemption')
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1)
SELECT *, 'kept' AS action FROM load_fact_transactions ANTI JOIN changes USING (transaction_id)
UNION ALL
SELECT *, 'replaced' FROM changes SEMI JOIN load_fact_transactions USING (transaction_id)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN load_fact_transactions USING (transaction_id)
