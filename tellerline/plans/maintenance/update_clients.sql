WITH requests AS (
    SELECT DISTINCT seq, kind, client_id, first_name, last_name,
           nullif(middle_name, '') AS middle_name, address, mobile_phone,
           nullif(email, '') AS email,
           strlen(first_name) BETWEEN 1 AND 50 AND strlen(last_name) BETWEEN 1 AND 50
               AND coalesce(strlen(middle_name), 0) <= 50 AND address <> ''
               AND strlen(mobile_phone) BETWEEN 1 AND 20
               AND coalesce(strlen(email), 0) <= 100 AS fits
    FROM change_requests
    WHERE kind = 'update_client'
),
latest AS (
    FROM requests WHERE fits
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY seq DESC) = 1
)
SELECT latest.* EXCLUDE (seq, kind, fits), status FROM latest JOIN bank_clients USING (client_id)
UNION ALL
SELECT * FROM bank_clients ANTI JOIN latest USING (client_id)
