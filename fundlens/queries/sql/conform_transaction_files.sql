SELECT file_id, line_no, ids[1] AS transaction_id, ids[2] AS investor_id, ids[3] AS amfi_code,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d\d?-\d\d?-\d{4}') THEN try_strptime(day, '%d-%m-%Y')
       END::DATE AS transaction_date,
       CASE lower(kind) WHEN 'sip' THEN 'SIP' WHEN 'lumpsum' THEN 'Lumpsum'
            WHEN 'redemption' THEN 'Redemption' ELSE kind END AS transaction_type,
       amount,
       if(regexp_full_match(record['units'], '[+-]?[0-9.]+'),
          try_cast(record['units'] AS DOUBLE), NULL) AS units,
       record['state'] AS state,
       CASE WHEN kyc IN ('verified', 'yes') THEN 'Yes' WHEN kyc = 'no' THEN 'No'
            ELSE 'Pending' END AS kyc_status
FROM (SELECT *, record['transaction_date'] AS day, record['transaction_type'] AS kind,
             lower(record['kyc_status']) AS kyc,
             [if(regexp_full_match(id, '[+-]?\d+'), try_cast(id AS BIGINT), NULL)
              FOR id IN [record['transaction_id'], record['investor_id'], record['amfi_code']]] AS ids
      FROM file_lines)
WHERE amount > 0
