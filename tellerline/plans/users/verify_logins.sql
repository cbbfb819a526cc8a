WITH owners AS (
    FROM bank_users WHERE username <> ''
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY user_id) = 1
),
attempts AS (
    SELECT DISTINCT seq, ts, username, owners.user_id,
           coalesce(unhex(sha256(nullif(password, ''))) = hashed_password, false) AS succeeded
    FROM user_requests LEFT JOIN owners USING (username)
    WHERE kind = 'login'
)
SELECT seq, user_id,
       CASE WHEN user_id IS NULL THEN -20021 WHEN succeeded THEN 0 ELSE -20020 END AS code
FROM attempts
