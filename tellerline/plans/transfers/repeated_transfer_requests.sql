WITH complete AS (SELECT DISTINCT * FROM transfer_requests WHERE COLUMNS(*) IS NOT NULL)
SELECT later.*, min(earlier.seq) AS earlier_seq, arg_min(earlier.ts, earlier.seq) AS earlier_ts
FROM complete later JOIN complete earlier USING (from_account_id, to_account_id, amount)
WHERE earlier.seq < later.seq
  AND later.ts BETWEEN earlier.ts - INTERVAL 1 HOUR AND earlier.ts + INTERVAL 1 HOUR
GROUP BY ALL
