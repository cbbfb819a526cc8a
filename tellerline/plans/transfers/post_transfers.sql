WITH requests AS (
    SELECT DISTINCT r.*, s.currency AS currency_from, t.currency AS currency_to, s.balance AS funds
    FROM transfer_requests AS r
    LEFT JOIN accounts AS s ON s.account_id = from_account_id
    LEFT JOIN accounts AS t ON t.account_id = to_account_id
),
rated AS (
    SELECT r.*, if(r.currency_from = r.currency_to, 1, q.rate)::DECIMAL(10, 4) AS rate
    FROM requests AS r
    ASOF LEFT JOIN exchange_rates AS q
        ON r.currency_from = q.currency_from AND r.currency_to = q.currency_to
        AND ts >= effective_date
),
screened AS (
    SELECT *, TRY_CAST(round(amount::DECIMAL(24, 2) * rate, 2) AS DECIMAL(15, 2)) AS credit,
           CASE WHEN currency_from IS NULL THEN -20001
                WHEN currency_to IS NULL THEN -20002
                WHEN funds < amount THEN -20003
                WHEN rate IS NULL THEN -20004
                WHEN credit IS NULL THEN -1
                ELSE 0 END AS code
    FROM rated
),
posted AS (FROM screened WHERE code = 0),
sums AS (
    SELECT account_id, balance,
           (SELECT coalesce(sum(amount), 0) FROM posted WHERE from_account_id = account_id)
               AS debited,
           (SELECT coalesce(sum(credit), 0) FROM posted WHERE to_account_id = account_id)
               AS credited
    FROM accounts
)
SELECT account_id, debited, credited, balance - debited + credited AS balance FROM sums
