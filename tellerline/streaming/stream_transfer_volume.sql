SELECT date_trunc('hour', transaction_date) AS hour_start, currency_from, currency_to,
       count(*) AS transfers, sum(amount) AS total_amount, max(amount) AS max_amount
FROM (SELECT DISTINCT * FROM bank_transactions WHERE transaction_date IS NOT NULL)
GROUP BY ALL
