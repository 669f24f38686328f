PIVOT (SELECT category, month[1:4]::INT AS year, 'm' || month[6:7] AS cell,
              if(isfinite(net_inflow_crore), net_inflow_crore, NULL) AS inflow
       FROM (SELECT DISTINCT * FROM category_inflows)
       WHERE category IS NOT NULL AND regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])'))
ON cell IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
USING sum(inflow)
GROUP BY category, year
