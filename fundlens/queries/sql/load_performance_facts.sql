SELECT DISTINCT amfi_code, (amfi_code || '20251231')::BIGINT AS performance_id,
       return_1y, return_3y, return_5y, expense_ratio, expense_ratio_anomaly,
       if(aum_crore IS NULL, NULL, performance_id) AS aum_id,
       if(aum_crore IS NULL, NULL, DATE '2025-12-31') AS date_key,
       aum_crore::DOUBLE AS aum_amount
FROM clean_scheme_performance JOIN scheme_performance USING (amfi_code)
