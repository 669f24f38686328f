WITH days AS (
    SELECT investor_id, amfi_code, transaction_date AS date,
           transaction_type = 'Redemption' AS is_sale, sum(units) AS units,
           sum(amount) / sum(units) AS price
    FROM transactions
    WHERE investor_id IS NOT NULL AND amfi_code IS NOT NULL AND isfinite(units) AND units > 0
      AND transaction_date <= DATE '2025-12-31'
    GROUP BY ALL),
totals AS (
    SELECT *, sum(if(is_sale, 0, units)) OVER history AS bought,
           sum(if(is_sale, units, 0)) OVER history AS sold
    FROM days
    WINDOW history AS (PARTITION BY investor_id, amfi_code ORDER BY date, is_sale)),
stretches AS (
    SELECT *, lag(upto, 1, 0) OVER (PARTITION BY investor_id, amfi_code, is_sale ORDER BY date) AS since
    FROM (SELECT *, round(if(is_sale, sold - greatest(0, max(sold - bought) OVER history), bought), 4)
                        AS upto
          FROM totals
          WINDOW history AS (PARTITION BY investor_id, amfi_code ORDER BY date, is_sale)))
SELECT investor_id, amfi_code, year, round(sum(matched), 4) AS units_sold,
       sum(matched * price) AS proceeds,
       sum(if(held > 365, 0, matched * margin)) AS short_term_gain,
       sum(if(held > 365, matched * margin, 0)) AS long_term_gain
FROM (SELECT investor_id, amfi_code, year(sale.date)::INT AS year, sale.date - lot.date AS held,
             sale.price, sale.price - lot.price AS margin,
             least(sale.upto, lot.upto) - greatest(sale.since, lot.since) AS matched
      FROM stretches AS sale JOIN stretches AS lot USING (investor_id, amfi_code)
      WHERE sale.is_sale AND NOT lot.is_sale)
WHERE matched > 0
GROUP BY ALL
