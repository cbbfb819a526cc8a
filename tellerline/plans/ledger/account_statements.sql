WITH ledger AS (SELECT DISTINCT * FROM bank_transactions),
entries AS (
    SELECT from_account_id AS account_id, transaction_id, 'debit' AS side, transaction_date,
           -amount::DECIMAL(38, 2) AS delta
    FROM ledger
    UNION ALL
    SELECT to_account_id, transaction_id, 'credit', transaction_date,
           round(amount::DECIMAL(24, 2) * exchange_rate, 2)
    FROM ledger
)
SELECT account_id, row_number() OVER so_far AS line_no, transaction_id, side, transaction_date,
       delta,
       balance - sum(delta) OVER (PARTITION BY account_id) + sum(delta) OVER so_far AS balance_after
FROM entries JOIN accounts USING (account_id)
WINDOW so_far AS (PARTITION BY account_id ORDER BY transaction_id, side DESC)
