WITH newest AS (
    SELECT currency_from AS currency, arg_max(rate, effective_date) AS rate
    FROM exchange_rates
    WHERE currency_to = 'BGN' AND currency_from <> 'BGN'
    GROUP BY currency_from
),
wealthy AS (
    SELECT client_id
    FROM accounts LEFT JOIN newest USING (currency)
    GROUP BY client_id
    HAVING sum(balance::DECIMAL(24, 2) * coalesce(rate, 1)) >= 100000
)
SELECT CASE WHEN last_login < TIMESTAMP '2023-11-30 12:00:00' THEN 'archive'
            WHEN last_password_change < TIMESTAMP '2023-11-30 12:00:00' THEN 'password_notice'
       END AS action,
       user_id AS subject_id, client_id
FROM bank_users
WHERE action IS NOT NULL
UNION ALL
SELECT 'vip_promotion', client_id, client_id
FROM bank_clients JOIN wealthy USING (client_id)
WHERE status IS DISTINCT FROM 'VIP клиент'
