WITH ledger AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_date IS NOT NULL),
sides(flow_date, currency, debit, credit) AS (
    SELECT transaction_date::DATE, currency_from, amount, 0 FROM ledger
    UNION ALL
    SELECT transaction_date::DATE, currency_to, 0, round(amount::DECIMAL(24, 2) * exchange_rate, 2)
    FROM ledger
)
SELECT flow_date, currency, sum(debit) AS debited, sum(credit) AS credited,
       sum(credit - debit) AS net,
       sum(sum(credit - debit)) OVER (PARTITION BY currency ORDER BY flow_date) AS running_net
FROM sides
GROUP BY flow_date, currency
