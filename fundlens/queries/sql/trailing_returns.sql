SELECT amfi_code, max(date) AS nav_date,
       (arg_max(nav, date) FILTER (date > '2025-11-30')
        / arg_max(nav, date) FILTER (date <= '2025-11-30')) - 1 AS return_1m,
       (arg_max(nav, date) FILTER (date > '2025-09-30')
        / arg_max(nav, date) FILTER (date <= '2025-09-30')) - 1 AS return_3m,
       (arg_max(nav, date) FILTER (date > '2025-06-30')
        / arg_max(nav, date) FILTER (date <= '2025-06-30')) - 1 AS return_6m,
       (arg_max(nav, date) FILTER (date > '2024-12-31')
        / arg_max(nav, date) FILTER (date <= '2024-12-31')) - 1 AS return_1y,
       cbrt(arg_max(nav, date) FILTER (date > '2022-12-31')
        / arg_max(nav, date) FILTER (date <= '2022-12-31')) - 1 AS return_3y
FROM prices
WHERE date <= '2025-12-31'
GROUP BY amfi_code
