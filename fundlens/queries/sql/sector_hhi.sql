SELECT amfi_code, portfolio_date, count(*)::INT AS sector_count,
       sum(pow(weight / 100, 2)) AS sector_hhi,
       first(sector ORDER BY round(weight, 6) DESC, sector) AS top_sector
FROM (SELECT amfi_code, portfolio_date, sector, sum(weight_pct) AS weight
      FROM holdings WHERE sector IS NOT NULL AND weight_pct IS NOT NULL GROUP BY ALL)
GROUP BY amfi_code, portfolio_date
