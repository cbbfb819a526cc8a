WITH requests AS (
    SELECT DISTINCT seq, client_id,
           EXISTS (FROM bank_clients AS c WHERE c.client_id = r.client_id) AS present,
           client_id IN (SELECT client_id FROM accounts UNION SELECT client_id FROM bank_users)
               AS used
    FROM change_requests AS r
    WHERE kind = 'delete_client'
)
SELECT seq, client_id, if(present AND used, -20015, 0) AS code,
       present AND NOT used AND seq = min(seq) OVER (PARTITION BY client_id) AS deleted
FROM requests
