SELECT if(tier IN ('T30', 'B30'), tier, 'Unknown') AS city_tier, count(*) AS transaction_count,
       sum(paid) AS amount, 100 * sum(paid) / sum(sum(paid)) OVER () AS share_pct
FROM (SELECT t.amount AS paid, c.city_tier AS tier
      FROM transactions t
      LEFT JOIN investor_addresses a
          ON a.investor_id = t.investor_id AND a.valid_from <= t.transaction_date
      LEFT JOIN cities c USING (city_id)
      QUALIFY row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY valid_from DESC, address_id DESC) = 1)
GROUP BY 1
