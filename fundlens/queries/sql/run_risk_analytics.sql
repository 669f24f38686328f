SELECT 'var_cvar_report' AS output_name, count(*) AS row_count FROM var_cvar_report
UNION ALL SELECT 'rolling_sharpe', count(*) FROM rolling_sharpe
UNION ALL SELECT 'investor_cohorts', count(*) FROM investor_cohorts
UNION ALL SELECT 'sip_continuity', count(*) FROM sip_continuity
UNION ALL SELECT 'portfolio_hhi', count(*) FROM portfolio_hhi
UNION ALL SELECT 'at_risk_investors', count(*) FROM sip_continuity WHERE status = 'At-Risk'
