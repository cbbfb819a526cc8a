SELECT DISTINCT transaction_id, from_account_id, amount, currency_from, currency_to, exchange_rate
FROM bank_transactions
WHERE from_account_id IN (SELECT from_account_id FROM transfer_requests)
