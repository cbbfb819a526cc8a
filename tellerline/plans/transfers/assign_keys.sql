SELECT seq,
       (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
           + row_number() OVER (ORDER BY seq) AS transaction_id
FROM (SELECT DISTINCT seq FROM transfer_requests)
