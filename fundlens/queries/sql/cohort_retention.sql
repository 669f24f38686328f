WITH joined AS (SELECT investor_id, min(month_start) AS cohort FROM dated_sips GROUP BY investor_id)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month_start)::INT AS months_since,
       count(DISTINCT investor_id) AS active_investors, cohort_size,
       active_investors / cohort_size AS retention
FROM dated_sips
JOIN joined USING (investor_id)
JOIN (SELECT cohort, count(*) AS cohort_size FROM joined GROUP BY cohort) USING (cohort)
GROUP BY cohort, month_start, cohort_size
