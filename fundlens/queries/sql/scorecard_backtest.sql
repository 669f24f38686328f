WITH known AS (
    SELECT cutoff_date, amfi_code, date, nav
    FROM nav_history
    JOIN (SELECT last_day(unnest(generate_series(DATE '2022-03-01', DATE '2025-09-01',
                                                 INTERVAL 3 MONTH))) AS cutoff_date)
        ON greatest(date, make_timestamp(epoch_us(fetched_at))::DATE) <= cutoff_date
    WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND isfinite(nav) AND nav > 0
    QUALIFY row_number() OVER (PARTITION BY cutoff_date, amfi_code, date
                               ORDER BY fetched_at DESC, nav DESC) = 1),
aligned AS (
    SELECT *, max(nav) OVER (PARTITION BY cutoff_date, amfi_code ORDER BY date) AS peak
    FROM (SELECT *, nav / lag(nav) OVER (PARTITION BY cutoff_date, amfi_code ORDER BY date) - 1 AS r
          FROM known)
    JOIN benchmark_matrix USING (date)
    WHERE r IS NOT NULL),
measured AS (
    SELECT cutoff_date, amfi_code,
           [pow(arg_max(nav, date) / arg_min(nav, date), 365.25e0 / (max(date) - min(date))) - 1,
            if(stddev_samp(r) > 0, (avg(r) - 0.065e0 / 252) / stddev_samp(r) * sqrt(252), 0),
            if(min(gilt_return) < max(gilt_return), regr_intercept(r, gilt_return) * 252, NULL),
            -any_value(expense_ratio_pct),
            min(nav / peak - 1)] AS merits
    FROM aligned JOIN funds USING (amfi_code)
    GROUP BY cutoff_date, amfi_code
    HAVING count(*) >= 10),
shares AS (
    SELECT *, (rank() OVER ordered + count(*) OVER ordered) / 2
                  / count(*) OVER (PARTITION BY cutoff_date, weight) AS share
    FROM (SELECT cutoff_date, amfi_code, unnest([0.30e0, 0.25e0, 0.20e0, 0.15e0, 0.10e0]) AS weight,
                 round(unnest(merits), 10) AS merit
          FROM measured)
    WHERE merit IS NOT NULL
    WINDOW ordered AS (PARTITION BY cutoff_date, weight ORDER BY merit)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cutoff_date
                                 ORDER BY round(composite_score, 8) DESC, amfi_code) AS score_rank,
           (1 + 5 * (score_rank - 1) // count(*) OVER (PARTITION BY cutoff_date))::INT AS quintile
    FROM (SELECT cutoff_date, amfi_code, 100 * sum(weight * share) AS composite_score
          FROM shares GROUP BY ALL HAVING count(*) = 5))
SELECT *, avg(forward_return) OVER (PARTITION BY cutoff_date, quintile) AS quintile_return
FROM (SELECT ranked.*,
             arg_max(nav, date) FILTER (date > cutoff_date)
                 / arg_max(nav, date) FILTER (date <= cutoff_date) - 1 AS forward_return
      FROM ranked JOIN prices USING (amfi_code)
      WHERE date <= last_day(cutoff_date + INTERVAL 3 MONTH)
      GROUP BY ALL)
