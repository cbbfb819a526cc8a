WITH board AS (
    SELECT currency_from AS currency, arg_max(rate, effective_date) AS rate
    FROM exchange_rates
    WHERE currency_to = 'BGN' AND currency_from <> 'BGN'
      AND effective_date <= TIMESTAMP '2024-02-29 12:00:00'
    GROUP BY currency_from
),
newest AS (
    SELECT currency_from AS currency, arg_max(rate, effective_date) AS rate
    FROM exchange_rates
    WHERE currency_to = 'BGN' AND currency_from <> 'BGN'
    GROUP BY currency_from
),
immediate_totals AS (
    SELECT client_id,
           round(sum(balance::DECIMAL(24, 2) * coalesce(rate, 1)), 2) AS immediate_total
    FROM accounts LEFT JOIN board USING (currency)
    GROUP BY client_id
),
daily_totals AS (
    SELECT client_id, sum(balance::DECIMAL(24, 2) * coalesce(rate, 1)) AS daily_total
    FROM accounts LEFT JOIN newest USING (currency)
    GROUP BY client_id
)
SELECT client_id,
       immediate_total, if(immediate_total >= 100000, 'VIP клиент', 'standard') AS immediate_status,
       daily_total, if(daily_total >= 100000, 'VIP клиент', status) AS daily_status
FROM bank_clients JOIN immediate_totals USING (client_id) JOIN daily_totals USING (client_id)
WHERE immediate_status IS DISTINCT FROM daily_status
