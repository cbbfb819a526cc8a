WITH days AS (
    SELECT *, unnest(range(TIMESTAMP '2023-12-01', TIMESTAMP '2024-03-01', INTERVAL 1 DAY)) AS day
    FROM accounts
),
quotes AS (FROM exchange_rates WHERE currency_to = 'BGN' AND currency_from <> 'BGN'),
totals AS (
    SELECT client_id, day, round(sum(balance::DECIMAL(24, 2) * coalesce(rate, 1)), 2) AS total
    FROM days ASOF LEFT JOIN quotes ON currency = currency_from AND day >= effective_date
    GROUP BY client_id, day
),
flagged AS (
    SELECT *, total >= 100000 AS vip,
           lag(total >= 100000) OVER (PARTITION BY client_id ORDER BY day) AS vip_before
    FROM totals
)
SELECT client_id, (count(*) FILTER (vip))::INTEGER AS vip_days,
       (count(*) FILTER (vip <> vip_before))::INTEGER AS crossings,
       min(total) AS min_total, max(total) AS max_total
FROM flagged
GROUP BY client_id
HAVING bool_or(vip)
