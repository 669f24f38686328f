SELECT year(date)::INT AS year, fund_house, avg(aum_crore) AS avg_aum
FROM (SELECT DISTINCT * FROM aum_by_fund_house)
GROUP BY ALL
