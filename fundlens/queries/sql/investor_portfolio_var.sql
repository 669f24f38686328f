WITH held AS (SELECT * FROM investor_positions WHERE market_value > 0),
results AS (
    SELECT investor_id, sum(market_value * r) AS result
    FROM held
    JOIN calendar_returns USING (amfi_code)
    JOIN (SELECT amfi_code, max(date) AS last_day
          FROM prices WHERE date <= DATE '2025-12-31' GROUP BY amfi_code) USING (amfi_code)
    WHERE r IS NOT NULL AND date <= last_day
    GROUP BY investor_id, date),
risks AS (
    SELECT investor_id, quantile_cont(result, 0.05) AS var_95, avg(result) FILTER (in_tail) AS cvar_95
    FROM (SELECT *, percent_rank() OVER (PARTITION BY investor_id ORDER BY result) <= 0.05 AS in_tail
          FROM results)
    GROUP BY investor_id)
SELECT investor_id, portfolio_value, var_95, cvar_95
FROM risks
JOIN (SELECT investor_id, sum(market_value) AS portfolio_value FROM held GROUP BY investor_id)
    USING (investor_id)
