WITH sides(side, account_id, transaction_id) AS (
    SELECT 'sent', from_account_id, transaction_id FROM bank_transactions
    UNION
    SELECT 'received', to_account_id, transaction_id FROM bank_transactions
)
SELECT side, account_id, count(*) AS transfers
FROM sides
GROUP BY side, account_id
HAVING transfers >= 0.002 * (SELECT count(DISTINCT transaction_id) FROM bank_transactions)
