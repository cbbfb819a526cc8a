WITH board AS (
    SELECT currency_from AS currency, arg_max(rate, effective_date) AS rate
    FROM exchange_rates
    WHERE currency_to = 'BGN' AND currency_from <> 'BGN'
      AND effective_date <= TIMESTAMP '2024-02-29 12:00:00'
    GROUP BY currency_from
)
SELECT client_id,
       sum(balance::DECIMAL(24, 2) * coalesce(rate, 1)) AS total_balance,
       count(*) AS account_count,
       count(*) FILTER (rate IS NULL AND currency <> 'BGN') AS unrated_accounts
FROM accounts LEFT JOIN board USING (currency)
GROUP BY client_id
