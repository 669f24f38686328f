SELECT amfi_code, fund_house, scheme_name, category, sub_category, risk_category AS risk_grade, plan
FROM funds
WHERE fund_house IS NOT NULL AND scheme_name IS NOT NULL
