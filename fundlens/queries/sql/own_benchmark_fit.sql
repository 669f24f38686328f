SELECT amfi_code, benchmark, count(*) AS pair_count,
       if(min(index_return) < max(index_return),
          regr_intercept(daily_return, index_return) * 252, NULL) AS alpha,
       if(min(index_return) < max(index_return), regr_slope(daily_return, index_return), NULL) AS beta,
       stddev_samp(daily_return - index_return) * sqrt(252) AS tracking_error
FROM aligned_fund_returns AS aligned
JOIN funds USING (amfi_code)
JOIN index_returns ON index_name = benchmark AND index_returns.date = aligned.date
WHERE index_return IS NOT NULL
GROUP BY amfi_code, benchmark
HAVING count(*) >= 10
