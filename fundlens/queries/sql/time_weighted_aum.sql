SELECT year(date)::INT AS year, fund_house, count(aum_crore) AS days_covered,
       avg(aum_crore) AS avg_aum, avg(num_schemes) AS avg_schemes
FROM (SELECT fund_house, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM aum_by_fund_house GROUP BY fund_house)
ASOF LEFT JOIN (SELECT fund_house, date, aum_crore FROM aum_by_fund_house
                WHERE aum_crore IS NOT NULL) USING (fund_house, date)
ASOF LEFT JOIN (SELECT fund_house, date, num_schemes FROM aum_by_fund_house
                WHERE num_schemes IS NOT NULL) USING (fund_house, date)
GROUP BY ALL
