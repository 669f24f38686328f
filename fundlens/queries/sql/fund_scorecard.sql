WITH measures AS (
    SELECT amfi_code, unnest([0.30e0, 0.25e0, 0.20e0, 0.15e0, 0.10e0]) AS weight,
           round(unnest([cagr, sharpe_ratio, alpha, -expense_ratio_pct, max_drawdown]), 10) AS merit
    FROM fund_metrics),
ranks AS (
    SELECT amfi_code, weight,
           (rank() OVER ordered + count(*) OVER ordered) / 2
               / count(*) OVER (PARTITION BY weight) AS share
    FROM measures
    WHERE merit IS NOT NULL
    WINDOW ordered AS (PARTITION BY weight ORDER BY merit))
SELECT amfi_code, scheme_name, composite_score, cagr, sharpe_ratio, sortino_ratio
FROM fund_metrics
LEFT JOIN (SELECT amfi_code, 100 * sum(weight * share) AS composite_score
           FROM ranks GROUP BY amfi_code HAVING count(*) = 5) USING (amfi_code)
