SELECT amfi_code, arg_min(nav, date) AS start_nav, arg_max(nav, date) AS end_nav,
       count(*) - 1 AS trading_days,
       if(trading_days = 0, 0, pow(end_nav / start_nav, 252 / trading_days) - 1) AS cagr
FROM prices
GROUP BY amfi_code
