WITH steps AS (
    SELECT *, date - lag(date) OVER history AS gap,
           count(*) FILTER (daily_return <> 0) OVER history AS moves_so_far
    FROM running_drawdown
    JOIN (SELECT amfi_code, date, count(DISTINCT nav) > 1 AS restated,
                 bool_or(make_timestamp(epoch_us(fetched_at))::DATE <= date) AS punctual
          FROM nav_history WHERE isfinite(nav) AND nav > 0 GROUP BY ALL) USING (amfi_code, date)
    WINDOW history AS (PARTITION BY amfi_code ORDER BY date))
SELECT amfi_code, max(date) AS last_date, count(*) AS price_count,
       count(*) FILTER (NOT punctual) AS late_prices, count(*) FILTER (restated) AS restated_prices,
       max(gap)::INT AS longest_gap_days, max(date - level_since)::INT AS longest_standstill_days,
       count(*) FILTER (abs(daily_return) > 0.1e0) AS suspect_moves
FROM (SELECT *, min(date) OVER (PARTITION BY amfi_code, moves_so_far) AS level_since FROM steps)
GROUP BY amfi_code
