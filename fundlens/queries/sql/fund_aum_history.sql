WITH deals AS (
    SELECT *, if(transaction_type = 'Redemption', -1, 1) AS direction
    FROM transactions
    WHERE investor_id IS NOT NULL AND amfi_code IS NOT NULL AND isfinite(units) AND units > 0),
month_ends AS (
    SELECT amfi_code,
           last_day(unnest(generate_series(opened, DATE '2025-12-01', INTERVAL 1 MONTH))) AS date
    FROM (SELECT amfi_code, date_trunc('month', min(date)) AS opened FROM prices GROUP BY amfi_code)),
balances AS (
    SELECT amfi_code, date, round(sum(direction * units), 4) AS net_units,
           sum(if(last_day(transaction_date) = date, direction * amount, 0)) AS flow
    FROM month_ends JOIN deals USING (amfi_code)
    WHERE transaction_date <= date
    GROUP BY amfi_code, date)
SELECT amfi_code, balances.date AS date_key, net_units, net_units * nav AS aum_amount,
       round(flow, 2) AS net_flow,
       round(net_units * nav - lag(net_units * nav) OVER history - flow, 2) AS market_gain
FROM balances ASOF JOIN prices USING (amfi_code, date)
WINDOW history AS (PARTITION BY amfi_code ORDER BY balances.date)
