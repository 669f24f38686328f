SELECT table_name, source_rows, source_rows - rows_stored AS rows_dropped, rows_stored
FROM (VALUES
    ('dim_date', 2557, 2557),
    ('dim_fund', (SELECT count(*) FROM funds), (SELECT count(*) FROM load_dim_fund)),
    ('fact_nav', (SELECT count(DISTINCT whole) FROM nav_history AS whole),
                 (SELECT count(*) FROM prices)),
    ('fact_transactions', (SELECT count(DISTINCT whole) FROM investor_transactions AS whole),
                          (SELECT count(*) FROM transactions)),
    ('fact_performance', (SELECT count(DISTINCT whole) FROM scheme_performance AS whole),
                         (SELECT count(*) FROM load_performance_facts)),
    ('fact_aum', (SELECT count(DISTINCT whole) FROM scheme_performance AS whole),
                 (SELECT count(aum_id) FROM load_performance_facts))
) AS counts (table_name, source_rows, rows_stored)
