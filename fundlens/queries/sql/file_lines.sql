-- The data lines of the readable files; the record is null if the line is malformed.
SELECT file_id, line_no,
       CASE WHEN len(fields) = len(header)
            THEN map(header, [nullif(field, '') FOR field IN fields]) END AS record,
       if(regexp_full_match(record['amount'], '[+-]?[0-9.]+'),
          try_cast(record['amount'] AS DOUBLE), NULL) AS amount
FROM file_records JOIN file_headers USING (file_id)
WHERE status = 'read' AND line_no > 1 AND NOT is_blank
