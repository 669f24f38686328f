WITH year_ends AS (
    SELECT amfi_code, year(date)::INT AS year, arg_max(nav, date) AS nav FROM prices GROUP BY ALL),
returns AS (
    SELECT this.amfi_code, this.year, this.nav / prior.nav - 1 AS year_return
    FROM year_ends AS this
    JOIN year_ends AS prior ON prior.amfi_code = this.amfi_code AND prior.year = this.year - 1),
ranked AS (
    SELECT amfi_code, year, sub_category, year_return,
           count(*) OVER (PARTITION BY year, sub_category) AS peer_count,
           (rank() OVER ordered + count(*) OVER ordered) / 2 / peer_count AS percentile_rank
    FROM returns JOIN funds USING (amfi_code)
    WHERE sub_category IS NOT NULL
    WINDOW ordered AS (PARTITION BY year, sub_category ORDER BY round(year_return, 10)))
SELECT this.*, prior.percentile_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS prior ON prior.amfi_code = this.amfi_code AND prior.year = this.year - 1
