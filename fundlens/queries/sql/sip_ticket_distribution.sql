WITH sips AS (SELECT age_group, amount FROM transactions WHERE transaction_type = 'SIP')
SELECT age_group, count(*) AS sip_count, q1, median, q3,
       min(amount) FILTER (inside) AS whisker_low, max(amount) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM sips
      JOIN (SELECT age_group, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
                   quantile_cont(amount, 0.75) AS q3
            FROM sips GROUP BY age_group) USING (age_group))
GROUP BY ALL
