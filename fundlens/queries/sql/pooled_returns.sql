-- All calendar returns with the sub-category and year of their pool.
SELECT sub_category, year(date) AS year, r
FROM calendar_returns JOIN funds USING (amfi_code)
WHERE r IS NOT NULL AND sub_category IS NOT NULL
