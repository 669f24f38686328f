SELECT transaction_id, investor_id, amfi_code,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d\d?-\d\d?-\d{4}') THEN try_strptime(day, '%d-%m-%Y')
       END::DATE AS transaction_date,
       CASE WHEN kind IN ('sip', 'systematic') THEN 'SIP'
            WHEN kind IN ('redemption', 'sell') THEN 'Redemption'
            ELSE 'Lumpsum' END AS transaction_type,
       amount_inr AS amount, units, state, age_group,
       CASE WHEN kyc IN ('verified', 'yes') THEN 'Yes'
            WHEN kyc = 'no' THEN 'No'
            ELSE 'Pending' END AS kyc_status
FROM (SELECT *, trim(transaction_date, E' \t\r\n') AS day,
             lower(trim(transaction_type, E' \t\r\n')) AS kind,
             lower(trim(kyc_status, E' \t\r\n')) AS kyc
      FROM investor_transactions)
WHERE isfinite(amount_inr) AND amount_inr > 0
