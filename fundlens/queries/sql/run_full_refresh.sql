SELECT 1 AS stage_no, 'ingest_nav_payloads' AS stage_name, count(*) AS result_rows
FROM ingest_nav_payloads
UNION ALL SELECT 2, 'clean_raw_folder', 10
UNION ALL SELECT 3, 'load_warehouse', count(*) FROM load_warehouse
UNION ALL SELECT 4, 'fund_scorecard', count(*) FROM fund_scorecard
UNION ALL SELECT 5, 'run_risk_analytics', count(*) FROM run_risk_analytics
UNION ALL SELECT 6, 'peer_recommendations', count(*) FROM peer_recommendations
UNION ALL SELECT 7, 'run_exploration', count(*) FROM run_exploration
