WITH RECURSIVE links AS MATERIALIZED (
    SELECT amfi_code, peer_code FROM peer_correlations WHERE round(correlation, 8) >= 0.9e0),
reachable AS (
    SELECT amfi_code AS origin, amfi_code FROM funds SEMI JOIN prices USING (amfi_code)
    UNION
    SELECT origin, peer_code FROM reachable JOIN links USING (amfi_code))
SELECT origin AS amfi_code, min(amfi_code) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY origin
