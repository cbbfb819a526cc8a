WITH keys(table_name, key_name, key_value, content) AS (
    SELECT 'departments', unnest(['department_id', 'name']),
           unnest([department_id::VARCHAR, name]), t::VARCHAR
    FROM departments AS t
    UNION ALL
    SELECT 'employees', 'employee_id', employee_id::VARCHAR, t::VARCHAR FROM employees AS t
    UNION ALL
    SELECT 'employee_department_movements', 'movement_id', movement_id::VARCHAR, t::VARCHAR
    FROM employee_department_movements AS t
    UNION ALL
    SELECT 'employee_status_history', 'status_id', status_id::VARCHAR, t::VARCHAR
    FROM employee_status_history AS t
    UNION ALL
    SELECT 'bank_clients', 'client_id', client_id::VARCHAR, t::VARCHAR FROM bank_clients AS t
    UNION ALL
    SELECT 'accounts', unnest(['account_id', 'account_number']),
           unnest([account_id::VARCHAR, account_number]), t::VARCHAR
    FROM accounts AS t
    UNION ALL
    SELECT 'exchange_rates', 'pair_date',
           concat_ws('|', currency_from, currency_to,
                     strftime(effective_date, '%Y-%m-%d %H:%M:%S.%f')),
           t::VARCHAR
    FROM exchange_rates AS t
    UNION ALL
    SELECT 'bank_transactions', 'transaction_id', transaction_id::VARCHAR, t::VARCHAR
    FROM bank_transactions AS t
    UNION ALL
    SELECT 'bank_users', unnest(['user_id', 'client_id', 'username']),
           unnest([user_id::VARCHAR, client_id::VARCHAR, username]), t::VARCHAR
    FROM bank_users AS t
)
SELECT table_name, key_name, key_value, count(*) AS row_count,
       count(DISTINCT content) AS distinct_rows
FROM keys
WHERE key_value <> ''
GROUP BY table_name, key_name, key_value
HAVING row_count > 1
