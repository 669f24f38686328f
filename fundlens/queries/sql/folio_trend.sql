SELECT DISTINCT month, total_folios_crore
FROM industry_folio_count
