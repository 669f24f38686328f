-- The headline figure of each of the five risk findings, in order.
WITH categorised AS (SELECT amfi_code, sub_category FROM funds WHERE sub_category IS NOT NULL)
SELECT unnest([
    (SELECT -100 * avg(var_95) FROM var_cvar_report JOIN categorised USING (amfi_code)
     GROUP BY sub_category ORDER BY 1 DESC LIMIT 1),
    (SELECT 100 * max(total_invested) / sum(total_invested) FROM investor_cohorts),
    (SELECT 100 * avg((gap_days > 35)::INT) FROM sip_continuity),
    (SELECT avg(hhi_score)
     FROM (SELECT DISTINCT ON (amfi_code) * FROM portfolio_hhi ORDER BY portfolio_date DESC)
     JOIN categorised USING (amfi_code)
     GROUP BY sub_category ORDER BY 1 DESC LIMIT 1),
    (SELECT max(median_sharpe) FROM market_phase_performance WHERE period = '2024 Correction')
]) AS value
