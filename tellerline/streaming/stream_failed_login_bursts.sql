WITH owners AS (
    FROM bank_users WHERE username <> ''
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY user_id) = 1
),
attempts AS (
    SELECT DISTINCT seq, ts, username, owners.user_id,
           coalesce(unhex(sha256(nullif(password, ''))) = hashed_password, false) AS succeeded
    FROM user_requests LEFT JOIN owners USING (username)
    WHERE kind = 'login'
),
failed AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY username ORDER BY ts) + INTERVAL 10 MINUTE AS opens
    FROM attempts
    WHERE username <> '' AND NOT succeeded
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY ts) AS burst FROM failed
)
SELECT username, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS failures,
       count(user_id) > 0 AS known_user
FROM numbered
GROUP BY username, burst
HAVING failures >= 5
