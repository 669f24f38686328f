WITH held AS (
    SELECT amfi_code, sub_category, stock_symbol, weight_pct
    FROM holdings JOIN funds USING (amfi_code)
    QUALIFY portfolio_date = max(portfolio_date) OVER (PARTITION BY amfi_code) AND weight_pct > 0)
SELECT amfi_code,
       (row_number() OVER (PARTITION BY amfi_code
                           ORDER BY round(overlap_pct, 6) DESC, peer_code))::INT AS peer_rank,
       peer_code, common_stocks, overlap_pct
FROM (SELECT own.amfi_code, peer.amfi_code AS peer_code, count(*)::INT AS common_stocks,
             sum(least(own.weight_pct, peer.weight_pct)) AS overlap_pct
      FROM held AS own JOIN held AS peer USING (sub_category, stock_symbol)
      WHERE own.amfi_code <> peer.amfi_code
      GROUP BY ALL)
QUALIFY peer_rank <= 3
