WITH typed AS (
    SELECT DISTINCT seq, kind, account_id, client_id, account_number,
           TRY_CAST(round(balance::DECIMAL(24, 4), 2) AS DECIMAL(15, 2)) AS balance,
           currency, nullif(account_name, '') AS account_name
    FROM change_requests
    WHERE kind = 'update_account'
),
requests AS (
    SELECT *, balance IS NOT NULL AND strlen(currency) BETWEEN 1 AND 3
              AND coalesce(strlen(account_name), 0) <= 200 AS fits
    FROM typed
),
latest AS (
    FROM requests WHERE fits
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
)
SELECT account_id, a.client_id, a.account_number, l.balance, l.currency, l.account_name
FROM accounts AS a JOIN latest AS l USING (account_id)
UNION ALL
SELECT * FROM accounts ANTI JOIN latest USING (account_id)
