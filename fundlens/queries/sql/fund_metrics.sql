SELECT amfi_code, scheme_name, expense_ratio_pct, cagr,
       if(spread > 0, excess / spread * sqrt(252), 0) AS sharpe_ratio,
       if(loss_spread > 0, excess / loss_spread * sqrt(252), 0) AS sortino_ratio,
       if(gilt_varies, intercept * 252, NULL) AS alpha, if(gilt_varies, slope, NULL) AS beta,
       max_drawdown, tracking_error
FROM (SELECT amfi_code,
             pow(arg_max(nav, date) / arg_min(nav, date),
                 365.25e0 / (max(date) - min(date))) - 1 AS cagr,
             avg(daily_return) - 0.065e0 / 252 AS excess,
             stddev_samp(daily_return) AS spread,
             stddev_samp(daily_return) FILTER (daily_return < 0) AS loss_spread,
             min(gilt_return) < max(gilt_return) AS gilt_varies,
             regr_intercept(daily_return, gilt_return) AS intercept,
             regr_slope(daily_return, gilt_return) AS slope,
             min(nav / peak - 1) AS max_drawdown,
             stddev_samp(daily_return - nifty_return) * sqrt(252) AS tracking_error
      FROM (SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS peak
            FROM aligned_fund_returns)
      GROUP BY amfi_code)
JOIN funds USING (amfi_code)
