SELECT currency_from, currency_to,
       arg_max(rate, effective_date) FILTER (in_force) AS current_rate,
       max(effective_date) FILTER (in_force) AS current_since,
       arg_max(rate, effective_date) AS newest_rate,
       max(effective_date) AS newest_since
FROM (SELECT *, effective_date <= TIMESTAMP '2024-02-29 12:00:00' AS in_force FROM exchange_rates)
GROUP BY currency_from, currency_to
