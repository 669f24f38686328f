SELECT file_id, status, count(line_no) AS data_lines,
       count(line_no) FILTER (record IS NULL) AS malformed_lines,
       count(record) FILTER (amount IS NULL OR amount <= 0) AS bad_amount_lines,
       count(*) FILTER (amount > 0) AS accepted_lines
FROM file_headers LEFT JOIN file_lines USING (file_id)
GROUP BY file_id, status
