SELECT investor_id, strftime(min(month_start), '%Y-%m') AS first_month,
       strftime(max(month_start), '%Y-%m') AS last_month,
       count(DISTINCT month_start)::INT AS month_count, count(*) AS sip_count,
       sum(amount) AS total_amount
FROM (SELECT *, dense_rank() OVER (PARTITION BY investor_id ORDER BY month_start) AS place
      FROM dated_sips)
GROUP BY investor_id, month_start - to_months(place::INT)
HAVING month_count >= 6
