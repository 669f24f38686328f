SELECT 'nav_trend' AS output_name, count(*) AS row_count FROM nav_trend
UNION ALL SELECT 'aum_by_year', count(*) FROM aum_by_year
UNION ALL SELECT 'sip_inflow_trend', count(*) FROM sip_inflow_trend
UNION ALL SELECT 'category_inflow_matrix', count(*) FROM category_inflow_matrix
UNION ALL SELECT 'age_group_share', count(*) FROM age_group_share
UNION ALL SELECT 'sip_ticket_distribution', count(*) FROM sip_ticket_distribution
UNION ALL SELECT 'capital_by_state', count(*) FROM capital_by_state
UNION ALL SELECT 'folio_trend', count(*) FROM folio_trend
UNION ALL SELECT 'return_correlation', count(*) FROM return_correlation
UNION ALL SELECT 'sector_allocation', count(*) FROM sector_allocation
