WITH nights AS (
    SELECT *, unnest(range(TIMESTAMP '2024-02-15', TIMESTAMP '2024-03-01', INTERVAL 1 DAY)) AS night
    FROM bank_users
),
judged AS (
    SELECT user_id, night,
           if(day(night) = 29, TIMESTAMP '2023-11-30', night - INTERVAL 3 MONTH) AS cutoff,
           coalesce(last_login < cutoff, false) AS idle,
           last_password_change < cutoff AND NOT idle AS warned
    FROM nights
)
SELECT user_id, min(night) FILTER (idle) AS archive_date,
       (count(*) FILTER (warned))::INTEGER AS notices,
       min(night) FILTER (warned) AS first_notice, max(night) FILTER (warned) AS last_notice
FROM judged
GROUP BY user_id
