SELECT state, sum(amount) AS amount
FROM transactions
WHERE state IS NOT NULL
GROUP BY state
