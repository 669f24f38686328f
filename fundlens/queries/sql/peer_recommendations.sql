WITH pool AS (
    SELECT funds.*, composite_score FROM fund_scorecard JOIN funds USING (amfi_code))
SELECT target.amfi_code AS target_amfi,
       (row_number() OVER (PARTITION BY target.amfi_code
                           ORDER BY round(peer.composite_score, 8) DESC NULLS LAST,
                                    peer.expense_ratio_pct NULLS LAST,
                                    peer.amfi_code))::INT AS peer_rank,
       peer.amfi_code, peer.scheme_name, peer.composite_score, peer.expense_ratio_pct
FROM pool AS target
JOIN pool AS peer ON peer.category = target.category AND peer.amfi_code <> target.amfi_code
QUALIFY peer_rank <= 3
