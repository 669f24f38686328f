SELECT column_name, bad_value, count(*) AS transaction_count,
       list(transaction_id ORDER BY transaction_id)[1:10] AS sample_ids
FROM (SELECT transaction_id, 'transaction_type' AS column_name,
             trim(transaction_type, E' \t\r\n') AS bad_value,
             ['sip', 'lumpsum', 'redemption'] AS known
      FROM investor_transactions
      UNION
      SELECT transaction_id, 'kyc_status', trim(kyc_status, E' \t\r\n'),
             ['verified', 'yes', 'no', 'pending']
      FROM investor_transactions)
WHERE bad_value IS NULL OR NOT list_contains(known, lower(bad_value))
GROUP BY column_name, bad_value
