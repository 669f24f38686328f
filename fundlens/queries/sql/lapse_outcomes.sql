-- The regular investors still paying at the cut-off, and whether they then really lapsed.
SELECT investor_id, count(*) FILTER (known) AS sip_count, count(*) = sip_count AS lapsed
FROM (SELECT *, transaction_date <= DATE '2025-09-30' AS known FROM dated_sips)
WHERE transaction_date <= DATE '2025-09-30' + 90
GROUP BY investor_id
HAVING sip_count >= 6 AND max(transaction_date) FILTER (known) >= DATE '2025-09-30' - 35
