SELECT amfi_code,
       (row_number() OVER (PARTITION BY amfi_code
                           ORDER BY round(correlation, 8) DESC, peer_code))::INT AS peer_rank,
       peer_code, correlation
FROM peer_correlations
QUALIFY peer_rank <= 3
