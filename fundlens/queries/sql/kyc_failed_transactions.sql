SELECT investor_id, amfi_code, amount
FROM transactions
WHERE kyc_status = 'No'
