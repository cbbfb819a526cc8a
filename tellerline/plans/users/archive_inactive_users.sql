SELECT user_id, username, client_id, last_login,
       coalesce(last_login < TIMESTAMP '2023-11-30 12:00:00', false) AS archived,
       if(archived, TIMESTAMP '2024-02-29 12:00:00', NULL) AS archive_date
FROM bank_users
