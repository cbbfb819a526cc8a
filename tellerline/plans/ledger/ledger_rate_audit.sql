WITH compared AS (
    SELECT t.*, if(t.currency_from = t.currency_to, 1, rate)::DECIMAL(10, 4) AS expected_rate
    FROM (SELECT DISTINCT * FROM bank_transactions) AS t
    ASOF LEFT JOIN exchange_rates AS r
        ON t.currency_from = r.currency_from AND t.currency_to = r.currency_to
        AND transaction_date >= effective_date
)
SELECT transaction_id,
       CASE WHEN expected_rate IS NOT NULL THEN 'wrong_rate'
            WHEN transaction_date IS NULL THEN 'no_date'
            ELSE 'no_rate' END AS finding,
       exchange_rate AS booked_rate, expected_rate,
       (round(amount::DECIMAL(24, 2) * exchange_rate, 2)
           - round(amount::DECIMAL(24, 2) * expected_rate, 2))::DECIMAL(38, 2) AS over_credited
FROM compared
WHERE expected_rate IS DISTINCT FROM exchange_rate
