SELECT scheme_code, scheme_name, fund_house, item ->> 'date' AS date, item ->> 'nav' AS nav, fetched_at
FROM (SELECT * EXCLUDE (items), unnest(items) AS item
      FROM (SELECT scheme_code, fetched_at, json_extract(body, '$.data[*]') AS items,
                   coalesce(body ->> '$.meta.scheme_name', label) AS scheme_name,
                   coalesce(body ->> '$.meta.fund_house', 'Unknown') AS fund_house
            FROM current_fetches))
