SELECT amfi_code, date, scheme_name, nav,
       CASE WHEN year(date) = 2023 THEN '2023 Bull Run'
            WHEN date BETWEEN '2024-03-01' AND '2024-06-30' THEN '2024 Correction' END AS period
FROM prices LEFT JOIN funds USING (amfi_code)
