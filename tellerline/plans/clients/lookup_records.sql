WITH probes(lookup, probe) AS (
    SELECT 'client_by_last_name', last_name FROM change_requests
    UNION SELECT 'account_by_number', account_number FROM change_requests
    UNION SELECT 'user_by_username', username FROM user_requests
),
records(lookup, probe, id) AS (
    SELECT 'client_by_last_name', last_name, client_id FROM bank_clients
    UNION ALL SELECT 'account_by_number', account_number, account_id FROM accounts
    UNION ALL SELECT 'user_by_username', username, user_id FROM bank_users
)
SELECT lookup, probe, count(id) AS match_count, min(id) AS first_id
FROM probes LEFT JOIN records USING (lookup, probe)
WHERE probe <> ''
GROUP BY ALL
