WITH rows(table_name, row_key, cells) AS (
    SELECT 'departments', department_id::VARCHAR, MAP {'name': name} FROM departments
    UNION ALL
    SELECT 'employees', employee_id::VARCHAR,
           MAP {'first_name': first_name, 'last_name': last_name, 'middle_name': middle_name,
                'address': address, 'mobile_phone': mobile_phone, 'email': email,
                'position': position, 'status': status}
    FROM employees
    UNION ALL
    SELECT 'employee_status_history', status_id::VARCHAR, MAP {'status': status}
    FROM employee_status_history
    UNION ALL
    SELECT 'bank_clients', client_id::VARCHAR,
           MAP {'first_name': first_name, 'last_name': last_name, 'middle_name': middle_name,
                'address': address, 'mobile_phone': mobile_phone, 'email': email, 'status': status}
    FROM bank_clients
    UNION ALL
    SELECT 'accounts', account_id::VARCHAR,
           MAP {'account_number': account_number, 'currency': currency,
                'account_name': account_name}
    FROM accounts
    UNION ALL
    SELECT 'exchange_rates',
           concat_ws('|', currency_from, currency_to,
                     strftime(effective_date, '%Y-%m-%d %H:%M:%S.%f')),
           MAP {'currency_from': currency_from, 'currency_to': currency_to}
    FROM exchange_rates
    UNION ALL
    SELECT 'bank_transactions', transaction_id::VARCHAR,
           MAP {'currency_from': currency_from, 'currency_to': currency_to}
    FROM bank_transactions
    UNION ALL
    SELECT 'bank_users', user_id::VARCHAR, MAP {'username': username} FROM bank_users
),
measured AS (
    SELECT table_name, row_key, unnest(map_keys(cells)) AS column_name,
           coalesce(strlen(unnest(map_values(cells))), 0)::INTEGER AS byte_count
    FROM rows
),
limits(column_name, max_bytes, required) AS (
    VALUES ('name', 100, true), ('first_name', 50, true), ('last_name', 50, true),
           ('middle_name', 50, false), ('address', NULL, true), ('mobile_phone', 20, true),
           ('email', 100, false), ('position', 100, true), ('status', 50, false),
           ('account_number', 50, true), ('account_name', 200, false), ('currency', 3, true),
           ('currency_from', 3, true), ('currency_to', 3, true), ('username', 100, true)
)
SELECT DISTINCT table_name, row_key, column_name,
       if(byte_count = 0, 'required', 'too_long') AS rule, byte_count
FROM measured JOIN limits USING (column_name)
WHERE byte_count > max_bytes
   OR byte_count = 0 AND (required OR table_name = 'employee_status_history')
