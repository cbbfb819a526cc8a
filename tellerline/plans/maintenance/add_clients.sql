WITH requests AS (
    SELECT DISTINCT seq, kind, client_id, first_name, last_name,
           nullif(middle_name, '') AS middle_name, address, mobile_phone,
           nullif(email, '') AS email,
           strlen(first_name) BETWEEN 1 AND 50 AND strlen(last_name) BETWEEN 1 AND 50
               AND coalesce(strlen(middle_name), 0) <= 50 AND address <> ''
               AND strlen(mobile_phone) BETWEEN 1 AND 20
               AND coalesce(strlen(email), 0) <= 100 AS fits
    FROM change_requests
    WHERE kind = 'add_client'
),
added AS (
    SELECT seq,
           (SELECT coalesce(max(client_id), 0) FROM bank_clients) + row_number() OVER (ORDER BY seq)
               AS client_id,
           first_name, last_name, middle_name, address, mobile_phone, email, 'standard' AS status
    FROM requests
    WHERE fits
)
SELECT seq, if(fits, 0, -20013) AS code, added.* EXCLUDE (seq)
FROM requests LEFT JOIN added USING (seq)
