SELECT dataset, key_id, key_date, count(*) AS row_count, count(DISTINCT version) AS versions
FROM (SELECT 'fund_master' AS dataset, amfi_code AS key_id, NULL::DATE AS key_date,
             whole::VARCHAR AS version
      FROM fund_master AS whole
      UNION ALL
      SELECT 'scheme_performance', amfi_code, NULL, whole::VARCHAR FROM scheme_performance AS whole
      UNION ALL
      SELECT 'investor_transactions', transaction_id, NULL, whole::VARCHAR
      FROM investor_transactions AS whole
      UNION ALL
      SELECT 'nav_history', amfi_code, date, [nav]::VARCHAR FROM nav_history WHERE date IS NOT NULL)
WHERE key_id IS NOT NULL
GROUP BY dataset, key_id, key_date
HAVING count(*) > 1
