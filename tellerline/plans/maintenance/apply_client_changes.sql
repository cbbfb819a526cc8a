WITH requests AS (
    SELECT DISTINCT seq, kind, client_id, first_name, last_name,
           nullif(middle_name, '') AS middle_name, address, mobile_phone,
           nullif(email, '') AS email,
           strlen(first_name) BETWEEN 1 AND 50 AND strlen(last_name) BETWEEN 1 AND 50
               AND coalesce(strlen(middle_name), 0) <= 50 AND address <> ''
               AND strlen(mobile_phone) BETWEEN 1 AND 20
               AND coalesce(strlen(email), 0) <= 100 AS fits
    FROM change_requests
    WHERE kind IN ('add_client', 'update_client', 'delete_client')
),
survivors AS (
    FROM bank_clients AS c
    WHERE client_id IN (SELECT client_id FROM accounts UNION SELECT client_id FROM bank_users)
       OR NOT EXISTS (FROM requests AS r WHERE kind = 'delete_client' AND r.client_id = c.client_id)
),
latest AS (
    FROM requests WHERE kind = 'update_client' AND fits
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY seq DESC) = 1
)
SELECT latest.* EXCLUDE (seq, kind, fits), status FROM latest JOIN survivors USING (client_id)
UNION ALL
SELECT * FROM survivors ANTI JOIN latest USING (client_id)
UNION ALL
SELECT (SELECT coalesce(max(client_id), 0) FROM bank_clients) + row_number() OVER (ORDER BY seq),
       first_name, last_name, middle_name, address, mobile_phone, email, 'standard'
FROM requests
WHERE kind = 'add_client' AND fits
