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
SELECT user_id,
       coalesce(date_trunc('second', arg_max(ts, seq) FILTER (succeeded)), u.last_login)
           AS last_login,
       count(*) FILTER (succeeded) AS successes,
       count(*) FILTER (NOT succeeded) AS failures
FROM bank_users AS u LEFT JOIN attempts USING (user_id)
GROUP BY user_id, u.last_login
