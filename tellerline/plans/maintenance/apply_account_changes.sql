WITH typed AS (
    SELECT DISTINCT seq, kind, account_id, client_id, account_number,
           TRY_CAST(round(balance::DECIMAL(24, 4), 2) AS DECIMAL(15, 2)) AS balance,
           currency, nullif(account_name, '') AS account_name
    FROM change_requests
    WHERE kind IN ('add_account', 'update_account', 'set_balance', 'delete_account')
),
requests AS (
    SELECT *, balance IS NOT NULL AND strlen(currency) BETWEEN 1 AND 3
              AND coalesce(strlen(account_name), 0) <= 200 AS fits
    FROM typed
),
closed AS (
    SELECT account_id, min(seq) AS closed_at
    FROM requests
    WHERE kind = 'delete_account'
      AND account_id NOT IN (SELECT unnest([from_account_id, to_account_id]) FROM bank_transactions)
    GROUP BY account_id
),
lives AS (FROM accounts LEFT JOIN closed USING (account_id)),
overwritten AS (
    FROM requests WHERE kind = 'update_account' AND fits
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
),
balances AS (
    SELECT account_id, arg_max(balance, seq) AS balance
    FROM requests
    WHERE kind = 'update_account' AND fits OR kind = 'set_balance' AND balance IS NOT NULL
    GROUP BY account_id
),
opened AS (
    FROM requests AS r
    WHERE kind = 'add_account' AND fits AND strlen(account_number) BETWEEN 1 AND 50
      AND client_id IN (SELECT client_id FROM bank_clients)
      AND NOT EXISTS (
          FROM lives AS l
          WHERE l.account_number = r.account_number AND (closed_at IS NULL OR closed_at > seq)
      )
    QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY seq) = 1
),
final_accounts AS (
    SELECT account_id, l.client_id, l.account_number, coalesce(b.balance, l.balance) AS balance,
           coalesce(o.currency, l.currency) AS currency,
           if(o.seq IS NULL, l.account_name, o.account_name) AS account_name
    FROM lives AS l
    LEFT JOIN overwritten AS o USING (account_id)
    LEFT JOIN balances AS b USING (account_id)
    WHERE closed_at IS NULL
    UNION ALL
    SELECT (SELECT coalesce(max(account_id), 0) FROM accounts) + row_number() OVER (ORDER BY seq),
           client_id, account_number, balance, currency, account_name
    FROM opened
)
SELECT * FROM final_accounts
