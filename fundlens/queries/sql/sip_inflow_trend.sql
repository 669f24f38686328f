SELECT DISTINCT month, sip_inflow_crore, month = max(month) OVER () AS is_latest
FROM monthly_sip_inflows
