WITH facts AS (
    SELECT 'fact_nav' AS fact_table, amfi_code, 'date_key' AS date_column, date AS day FROM prices
    UNION ALL
    SELECT 'fact_transactions', amfi_code, 'transaction_date', transaction_date FROM transactions
    UNION ALL
    SELECT 'fact_performance', amfi_code, NULL, NULL FROM load_performance_facts
    UNION ALL
    SELECT 'fact_aum', amfi_code, 'date_key', date_key FROM load_performance_facts
    WHERE aum_id IS NOT NULL)
SELECT fact_table, 'amfi_code' AS fk_column, amfi_code::VARCHAR AS missing_value, count(*) AS row_count
FROM facts ANTI JOIN load_dim_fund USING (amfi_code)
WHERE amfi_code IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT fact_table, date_column, day::VARCHAR, count(*)
FROM facts
WHERE year(day) NOT BETWEEN 2020 AND 2026
GROUP BY ALL
