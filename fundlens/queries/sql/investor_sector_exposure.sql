SELECT investor_id, sector, sum(market_value * weight_pct / 100) AS exposure,
       exposure / any_value(total) AS share
FROM (SELECT *, sum(market_value) OVER (PARTITION BY investor_id) AS total
      FROM investor_positions WHERE market_value > 0)
JOIN (SELECT * FROM holdings WHERE portfolio_date <= DATE '2025-12-31'
      QUALIFY portfolio_date = max(portfolio_date) OVER (PARTITION BY amfi_code)) USING (amfi_code)
WHERE sector IS NOT NULL AND weight_pct > 0
GROUP BY investor_id, sector
