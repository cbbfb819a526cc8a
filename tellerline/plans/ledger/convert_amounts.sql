SELECT transaction_id,
       if(t.currency_from = 'BGN', 1, rate)::DECIMAL(10, 4) AS rate_to_bgn,
       round(amount::DECIMAL(24, 2) * rate_to_bgn, 2)::DECIMAL(38, 2) AS amount_bgn
FROM (SELECT DISTINCT * FROM bank_transactions) AS t
ASOF LEFT JOIN (FROM exchange_rates WHERE currency_to = 'BGN') AS r
    ON t.currency_from = r.currency_from AND transaction_date >= effective_date
