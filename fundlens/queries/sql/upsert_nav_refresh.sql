SELECT amfi_code, date, coalesce(incoming.nav, stored.nav) AS nav, stored.nav AS previous_nav,
       CASE WHEN stored.nav IS NULL THEN 'inserted'
            WHEN incoming.nav <> stored.nav THEN 'updated'
            ELSE 'unchanged' END AS action
FROM prices AS stored
FULL JOIN fetched_prices AS incoming USING (amfi_code, date)
