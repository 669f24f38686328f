SELECT fund_a, fund_b, fund_house, count(x) AS common_days,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b, fund_house,
             if(b.r IS NULL, NULL, a.r) AS x, if(a.r IS NULL, NULL, b.r) AS y
      FROM grid_returns AS a JOIN grid_returns AS b USING (fund_house, date)
      WHERE a.amfi_code < b.amfi_code)
GROUP BY fund_a, fund_b, fund_house
