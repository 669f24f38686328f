WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY amfi_code ORDER BY portfolio_date) AS edition
    FROM holdings),
shifted AS (SELECT * REPLACE (edition + 1 AS edition) FROM numbered),
changes AS (
    SELECT amfi_code, max(now.portfolio_date) AS portfolio_date,
           max(earlier.portfolio_date) AS previous_date,
           count(*) - count(earlier.portfolio_date) AS stocks_entered,
           count(*) - count(now.portfolio_date) AS stocks_exited,
           sum(abs(if(now.portfolio_date IS NULL, 0, now.weight_pct)
                   - if(earlier.portfolio_date IS NULL, 0, earlier.weight_pct))) / 2 AS turnover_pct
    FROM numbered AS now
    FULL JOIN shifted AS earlier USING (amfi_code, edition, stock_symbol)
    GROUP BY amfi_code, edition)
SELECT * FROM changes WHERE portfolio_date IS NOT NULL AND previous_date IS NOT NULL
