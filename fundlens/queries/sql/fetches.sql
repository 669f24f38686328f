-- Every call to the price service, with its body if that is valid JSON.
SELECT *, coalesce(status_code = 200 AND json_array_length(body, '$.data') > 0, false) AS usable
FROM (SELECT * EXCLUDE (payload), if(json_valid(payload), payload, NULL)::JSON AS body
      FROM nav_payloads)
