-- Every line of every distributor file, split into trimmed fields.
SELECT file_id, line_no::INT AS line_no, trim(line, E' \t\r\n') = '' AS is_blank,
       [trim(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), E' \t\r\n')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM transaction_files))
