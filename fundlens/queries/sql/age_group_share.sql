SELECT age_group, count(*) AS transaction_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM transactions
WHERE age_group IS NOT NULL
GROUP BY age_group
