WITH newest AS (
    SELECT currency_from AS currency, arg_max(rate, effective_date) AS rate
    FROM exchange_rates
    WHERE currency_to = 'BGN' AND currency_from <> 'BGN'
    GROUP BY currency_from
),
totals AS (
    SELECT client_id, sum(balance::DECIMAL(24, 2) * coalesce(rate, 1)) AS total_bgn
    FROM accounts LEFT JOIN newest USING (currency)
    GROUP BY client_id
)
SELECT client_id, total_bgn,
       if(total_bgn >= 100000, 'VIP клиент', c.status) AS status,
       coalesce(total_bgn >= 100000 AND c.status IS DISTINCT FROM 'VIP клиент', false) AS promoted
FROM bank_clients AS c LEFT JOIN totals USING (client_id)
