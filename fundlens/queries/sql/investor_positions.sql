SELECT balances.*, greatest(net_units, 0) * nav AS market_value
FROM (SELECT investor_id, amfi_code,
             sum(if(transaction_type = 'Redemption', 0, amount)) AS purchased,
             sum(if(transaction_type = 'Redemption', amount, 0)) AS redeemed,
             round(sum(if(transaction_type = 'Redemption', -units, units)), 4) AS net_units
      FROM transactions
      WHERE investor_id IS NOT NULL AND amfi_code IS NOT NULL AND isfinite(units) AND units > 0
        AND transaction_date <= DATE '2025-12-31'
      GROUP BY ALL) balances
LEFT JOIN (SELECT amfi_code, arg_max(nav, date) AS nav
           FROM prices WHERE date <= DATE '2025-12-31' GROUP BY amfi_code) USING (amfi_code)
