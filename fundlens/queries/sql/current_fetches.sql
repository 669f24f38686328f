-- The newest usable fetch of each fund.
SELECT * FROM fetches
WHERE usable
QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY fetched_at DESC, fetch_id DESC) = 1
