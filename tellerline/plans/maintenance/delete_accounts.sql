WITH requests AS (
    SELECT DISTINCT seq, account_id,
           EXISTS (FROM accounts AS a WHERE a.account_id = r.account_id) AS present,
           account_id IN (SELECT unnest([from_account_id, to_account_id]) FROM bank_transactions)
               AS used
    FROM change_requests AS r
    WHERE kind = 'delete_account'
)
SELECT seq, account_id, if(present AND used, -20012, 0) AS code,
       present AND NOT used AND seq = min(seq) OVER (PARTITION BY account_id) AS deleted
FROM requests
