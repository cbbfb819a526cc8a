WITH board AS (
    SELECT currency_from AS currency, arg_max(rate, effective_date) AS rate
    FROM exchange_rates
    WHERE currency_to = 'BGN' AND currency_from <> 'BGN'
      AND effective_date <= TIMESTAMP '2024-02-29 12:00:00'
    GROUP BY currency_from
),
totals AS (
    SELECT client_id, round(sum(balance::DECIMAL(24, 2) * coalesce(rate, 1)), 2) AS total_bgn
    FROM accounts LEFT JOIN board USING (currency)
    GROUP BY client_id
)
SELECT client_id, total_bgn, c.status AS old_status,
       CASE WHEN total_bgn IS NULL THEN c.status
            WHEN total_bgn >= 100000 THEN 'VIP клиент'
            ELSE 'standard' END AS status
FROM bank_clients AS c LEFT JOIN totals USING (client_id)
