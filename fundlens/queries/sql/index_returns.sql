-- Every index on every date that any index lists, with its close, if valid, and its return.
SELECT *, level / lag(level) OVER (PARTITION BY index_name ORDER BY date) - 1 AS index_return
FROM (SELECT index_name, date, close_value,
             last_value(close_value IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY date) AS level
      FROM (SELECT index_name, unnest((SELECT list(DISTINCT date) FROM benchmark_indices)) AS date
            FROM (SELECT DISTINCT index_name FROM benchmark_indices))
      LEFT JOIN (SELECT DISTINCT * FROM benchmark_indices
                 WHERE isfinite(close_value) AND close_value > 0) USING (index_name, date))
