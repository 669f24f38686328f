-- Each holding once, with a finite or null weight.
SELECT DISTINCT * REPLACE (if(isfinite(weight_pct), weight_pct, NULL) AS weight_pct)
FROM portfolio_holdings
