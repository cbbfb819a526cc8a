WITH requests AS (
    SELECT currency_from, currency_to,
           TRY_CAST(round(rate::DECIMAL(24, 8), 4) AS DECIMAL(10, 4)) AS rate,
           date_trunc('second', effective_date) AS effective_date, seq
    FROM change_requests
    WHERE kind = 'set_rate'
      AND strlen(currency_from) BETWEEN 1 AND 3 AND strlen(currency_to) BETWEEN 1 AND 3
),
quotes AS (
    SELECT * FROM requests WHERE rate IS NOT NULL AND effective_date IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM exchange_rates
)
SELECT currency_from, currency_to, effective_date, rate, seq
FROM quotes
QUALIFY row_number() OVER (
    PARTITION BY currency_from, currency_to, effective_date ORDER BY seq DESC NULLS LAST
) = 1
