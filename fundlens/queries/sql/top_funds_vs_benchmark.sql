SELECT series, date, scheme_name,
       100 * level / first_value(level) OVER (PARTITION BY series ORDER BY date) AS rebased_value
FROM (SELECT amfi_code::VARCHAR AS series, date, scheme_name, nav AS level
      FROM prices
      JOIN (SELECT * FROM fund_scorecard
            ORDER BY round(composite_score, 8) DESC NULLS LAST, amfi_code LIMIT 5) USING (amfi_code)
      UNION ALL
      SELECT 'NIFTY50', date, NULL, nifty_close FROM benchmark_matrix WHERE nifty_close IS NOT NULL)
WHERE date >= DATE '2023-01-01'
