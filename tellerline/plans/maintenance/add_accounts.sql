WITH typed AS (
    SELECT DISTINCT seq, kind, account_id, client_id, account_number,
           TRY_CAST(round(balance::DECIMAL(24, 4), 2) AS DECIMAL(15, 2)) AS balance,
           currency, nullif(account_name, '') AS account_name
    FROM change_requests
    WHERE kind = 'add_account'
),
requests AS (
    SELECT *, balance IS NOT NULL AND strlen(currency) BETWEEN 1 AND 3
              AND coalesce(strlen(account_name), 0) <= 200 AS fits
    FROM typed
),
winners AS (
    SELECT *
    FROM requests
    WHERE fits AND strlen(account_number) BETWEEN 1 AND 50
      AND client_id IN (SELECT client_id FROM bank_clients)
      AND account_number NOT IN (SELECT account_number FROM accounts)
    QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY seq) = 1
),
added AS (
    SELECT seq,
           (SELECT coalesce(max(account_id), 0) FROM accounts) + row_number() OVER (ORDER BY seq)
               AS account_id,
           client_id, account_number, balance, currency, account_name
    FROM winners
)
SELECT seq, if(added.account_id IS NULL, -20010, 0) AS code, added.* EXCLUDE (seq)
FROM requests LEFT JOIN added USING (seq)
