SELECT transaction_id, deal.amfi_code, transaction_date, amount, date AS nav_date, nav,
       amount / nav AS implied_units
FROM transactions AS deal
ASOF LEFT JOIN prices ON prices.amfi_code = deal.amfi_code AND transaction_date >= date
