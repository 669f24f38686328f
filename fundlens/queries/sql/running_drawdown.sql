SELECT amfi_code, date, nav, nav / lag(nav) OVER history - 1 AS daily_return,
       max(nav) OVER history AS running_max, nav / running_max - 1 AS drawdown
FROM prices
WINDOW history AS (PARTITION BY amfi_code ORDER BY date)
