SELECT currency_to, rate, effective_date
FROM exchange_rates
WHERE currency_from = 'EUR'
ORDER BY effective_date DESC
