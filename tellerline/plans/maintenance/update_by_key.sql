WITH requests AS (
    SELECT DISTINCT seq, account_id,
           TRY_CAST(round(balance::DECIMAL(24, 4), 2) AS DECIMAL(15, 2)) AS wanted
    FROM change_requests
    WHERE kind = 'set_balance'
),
corrections AS (
    SELECT account_id, arg_max(wanted, seq) FILTER (wanted IS NOT NULL) AS latest,
           count(wanted) AS applied, count(*) - count(wanted) AS rejected
    FROM requests
    GROUP BY account_id
)
SELECT account_id, client_id, account_number, coalesce(latest, balance) AS balance, currency,
       account_name, coalesce(applied, 0) AS applied, coalesce(rejected, 0) AS rejected
FROM accounts LEFT JOIN corrections USING (account_id)
