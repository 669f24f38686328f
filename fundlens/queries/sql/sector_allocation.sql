SELECT *, weight_pct / nullif(sum(weight_pct) OVER (PARTITION BY portfolio_date), 0) AS share
FROM (SELECT portfolio_date, sector, sum(weight_pct) AS weight_pct
      FROM holdings WHERE sector IS NOT NULL GROUP BY ALL)
