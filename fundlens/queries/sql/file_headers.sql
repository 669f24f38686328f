-- Every distributor file with its standard column names and its status.
SELECT file_id, received_at,
       [CASE WHEN lower(name) IN ('amount_inr', 'transaction_amount', 'amt') THEN 'amount'
             WHEN lower(name) IN ('amfi', 'scheme_code') THEN 'amfi_code'
             ELSE lower(name) END FOR name IN fields] AS header,
       CASE WHEN file_name NOT LIKE '%.csv' THEN 'skipped'
            WHEN trim(content, E' \t\r\n') = '' THEN 'empty'
            WHEN list_unique(header) < len(header) THEN 'rejected'
            ELSE 'read' END AS status
FROM transaction_files JOIN file_records USING (file_id)
WHERE line_no = 1
