SELECT investor_id, count(*) AS sip_count, avg(gaps.gap_days) AS gap_days,
       if(avg(gaps.gap_days) > 35, 'At-Risk', 'Active') AS status
FROM sip_gap_days AS gaps
GROUP BY investor_id
HAVING count(*) >= 6
