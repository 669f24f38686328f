SELECT amfi_code, month, round(paid_in, 2) AS purchases, round(paid_out, 2) AS redemptions,
       round(paid_in - paid_out, 2) AS net_flow,
       round(sum(paid_in - paid_out) OVER (PARTITION BY amfi_code ORDER BY month), 2)
           AS cumulative_net_flow
FROM (SELECT amfi_code, strftime(transaction_date, '%Y-%m') AS month,
             sum(if(transaction_type = 'Redemption', 0, amount)) AS paid_in,
             sum(if(transaction_type = 'Redemption', amount, 0)) AS paid_out
      FROM transactions WHERE amfi_code IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL)
