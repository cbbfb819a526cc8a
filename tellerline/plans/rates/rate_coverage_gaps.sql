WITH uses(currency_from, currency_to, account_id, seq) AS (
    SELECT currency, 'BGN', account_id, NULL FROM accounts
    UNION
    SELECT s.currency, t.currency, NULL, seq
    FROM transfer_requests
    JOIN accounts AS s ON s.account_id = from_account_id
    JOIN accounts AS t ON t.account_id = to_account_id
),
quoted AS (
    SELECT currency_from, currency_to, count(*) AS quotes,
           max(effective_date) FILTER (effective_date <= TIMESTAMP '2024-02-29 12:00:00')
               AS current_since
    FROM exchange_rates
    GROUP BY ALL
)
SELECT currency_from, currency_to, count(account_id) AS accounts, count(seq) AS requests,
       CASE WHEN quotes IS NULL THEN 'missing'
            WHEN current_since IS NULL THEN 'not_yet_in_force'
            ELSE 'stale' END AS finding,
       current_since
FROM uses LEFT JOIN quoted USING (currency_from, currency_to)
WHERE currency_from <> currency_to
  AND (current_since IS NULL OR current_since < TIMESTAMP '2024-02-25 12:00:00')
GROUP BY ALL
