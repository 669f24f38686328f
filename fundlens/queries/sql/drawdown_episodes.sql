WITH peaks AS (
    SELECT amfi_code, date AS peak_date,
           lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS recovery_date
    FROM running_drawdown
    WHERE drawdown = 0)
SELECT peaks.amfi_code, peak_date, first(date ORDER BY day.drawdown, date) AS trough_date,
       recovery_date, min(day.drawdown) AS drawdown,
       (coalesce(recovery_date, max(date)) - peak_date)::INT AS days_under_water
FROM running_drawdown AS day
ASOF JOIN peaks ON peaks.amfi_code = day.amfi_code AND date >= peak_date
GROUP BY peaks.amfi_code, peak_date, recovery_date
HAVING min(day.drawdown) <= -0.05e0
