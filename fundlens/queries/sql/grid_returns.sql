-- The master's funds on every priced date from their first price on, with the return on that grid.
SELECT amfi_code, fund_house, sub_category, grid.date,
       nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY grid.date) - 1 AS r
FROM (SELECT amfi_code, fund_house, sub_category,
             unnest((SELECT list(DISTINCT date) FROM prices)) AS date
      FROM funds) grid
ASOF JOIN prices USING (amfi_code, date)
