-- The defined correlations between funds of one sub-category with 90 common days, both ways.
SELECT a.amfi_code, b.amfi_code AS peer_code, corr(a.r, b.r) AS correlation
FROM grid_returns AS a JOIN grid_returns AS b USING (sub_category, date)
WHERE a.amfi_code <> b.amfi_code AND a.r IS NOT NULL AND b.r IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 90 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
