WITH board AS (
    SELECT currency_from AS currency, arg_max(rate, effective_date) AS rate
    FROM exchange_rates
    WHERE currency_to = 'BGN' AND currency_from <> 'BGN'
      AND effective_date <= TIMESTAMP '2024-02-29 12:00:00'
    GROUP BY currency_from
),
holdings AS (
    SELECT client_id, count(*) AS account_count, count(DISTINCT currency) AS currency_count,
           sum(balance::DECIMAL(24, 2) * coalesce(rate, 1)) AS total_bgn
    FROM accounts LEFT JOIN board USING (currency)
    GROUP BY client_id
),
ledger AS (SELECT DISTINCT * FROM bank_transactions),
outgoing AS (
    SELECT client_id, count(*) AS sent, max(transaction_date) AS last_sent
    FROM ledger JOIN accounts ON account_id = from_account_id
    GROUP BY client_id
),
incoming AS (
    SELECT client_id, count(*) AS received, max(transaction_date) AS last_received
    FROM ledger JOIN accounts ON account_id = to_account_id
    GROUP BY client_id
),
online AS (SELECT client_id, max(last_login) AS last_login FROM bank_users GROUP BY client_id)
SELECT client_id, status,
       coalesce(account_count, 0) AS account_count, coalesce(currency_count, 0) AS currency_count,
       total_bgn, coalesce(sent, 0) AS sent, coalesce(received, 0) AS received,
       greatest(last_sent, last_received) AS last_transfer,
       online.client_id IS NOT NULL AS has_user, last_login
FROM bank_clients
LEFT JOIN holdings USING (client_id)
LEFT JOIN outgoing USING (client_id)
LEFT JOIN incoming USING (client_id)
LEFT JOIN online USING (client_id)
