SELECT row_number() OVER (ORDER BY user_id) AS notification_id, user_id, username,
       TIMESTAMP '2024-02-29 12:00:00' AS notification_date
FROM bank_users
WHERE last_password_change < TIMESTAMP '2023-11-30 12:00:00'
