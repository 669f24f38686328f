-- The headline figure of each of the ten market findings, in order.
WITH states AS (
    SELECT sum(amount) AS amount FROM capital_by_state
    WHERE trim(state, E' \t\r\n') <> ''
    GROUP BY lower(trim(state, E' \t\r\n')))
SELECT unnest([
    (SELECT 100 * avg(rose::INT)
     FROM (SELECT arg_max(nav, date) > arg_min(nav, date) AS rose
           FROM prices WHERE year(date) = 2023 GROUP BY amfi_code)),
    (SELECT max(avg_aum) FROM aum_by_year GROUP BY year ORDER BY year DESC LIMIT 1),
    (SELECT max(sip_inflow_crore) FROM monthly_sip_inflows),
    (SELECT sum(net_inflow_crore) FROM (SELECT DISTINCT * FROM category_inflows)
     WHERE isfinite(net_inflow_crore) GROUP BY category ORDER BY 1 DESC LIMIT 1),
    (SELECT max(share_pct) FROM age_group_share),
    (SELECT max(median) FROM sip_ticket_distribution),
    (SELECT 100 * list_sum(max(amount, 3)) / sum(amount) FROM states),
    (SELECT 100 * sum(amount) FILTER (amount < mean) / sum(amount)
     FROM (SELECT amount, avg(amount) OVER () AS mean FROM states)),
    (SELECT 100 * arg_max(total_folios_crore, month) / arg_min(total_folios_crore, month) - 100
     FROM folio_trend),
    (SELECT 100 * share FROM sector_allocation ORDER BY portfolio_date DESC, share DESC LIMIT 1)
]) AS value
