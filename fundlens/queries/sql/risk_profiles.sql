-- The three figures by which funds with at least 90 returns are clustered.
SELECT amfi_code, avg(daily_return) * 252 AS annual_return,
       stddev_samp(daily_return) * sqrt(252) AS volatility, min(drawdown) AS max_drawdown
FROM running_drawdown
GROUP BY amfi_code
HAVING count(daily_return) >= 90
