WITH compared (comparison, subject, fund_count, value) AS (
    SELECT 'cohort_ticket', first_tx_year::VARCHAR, NULL::BIGINT,
           avg_sip_amount / (SELECT avg_sip_amount FROM investor_cohorts WHERE first_tx_year = 2024)
    FROM investor_cohorts
    UNION ALL
    SELECT 'sector_concentration', sub_category, count(*), avg(latest)
    FROM (SELECT amfi_code, arg_max(s.sector_hhi, portfolio_date) AS latest
          FROM sector_hhi s GROUP BY amfi_code)
    JOIN funds USING (amfi_code)
    WHERE category = 'Equity'
    GROUP BY sub_category
    UNION ALL
    SELECT 'raw_return', sub_category, count(gain), avg(gain)
    FROM (SELECT amfi_code, arg_max(nav, date) FILTER (year(date) = 2025)
                            / arg_max(nav, date) FILTER (year(date) = 2022) - 1 AS gain
          FROM prices GROUP BY amfi_code)
    JOIN funds USING (amfi_code)
    GROUP BY sub_category
    UNION ALL
    SELECT 'correction_sharpe', sub_category, fund_count, mean_sharpe
    FROM market_phase_performance
    WHERE period = '2024 Correction')
SELECT *, rank() OVER (PARTITION BY comparison ORDER BY round(value, 8) DESC)::INT AS value_rank
FROM compared
WHERE subject IS NOT NULL AND value IS NOT NULL
