SELECT 'top_funds_by_aum' AS report_name, count(*) AS row_count FROM top_funds_by_aum
UNION ALL SELECT 'monthly_average_nav', count(*) FROM monthly_average_nav
UNION ALL SELECT 'sip_capital_by_year', count(*) FROM sip_capital_by_year
UNION ALL SELECT 'sales_by_state', count(*) FROM sales_by_state
UNION ALL SELECT 'low_cost_funds', count(*) FROM low_cost_funds
UNION ALL SELECT 'exposure_by_risk_grade', count(*) FROM exposure_by_risk_grade
UNION ALL SELECT 'kyc_failed_transactions', count(*) FROM kyc_failed_transactions
UNION ALL SELECT 'top_funds_by_5y_return', count(*) FROM top_funds_by_5y_return
UNION ALL SELECT 'redemptions_by_fund', count(*) FROM redemptions_by_fund
UNION ALL SELECT 'schemes_by_category', count(*) FROM schemes_by_category
