WITH links(table_name, row_id, column_name, parent, missing_id) AS (
    SELECT 'employees', employee_id, unnest(['department_id', 'manager_id']),
           unnest(['department', 'employee']), unnest([department_id, manager_id])
    FROM employees
    UNION
    SELECT 'employee_department_movements', movement_id,
           unnest(['employee_id', 'old_department_id', 'new_department_id']),
           unnest(['employee', 'department', 'department']),
           unnest([employee_id, old_department_id, new_department_id])
    FROM employee_department_movements
    UNION
    SELECT 'employee_status_history', status_id, 'employee_id', 'employee', employee_id
    FROM employee_status_history
    UNION
    SELECT 'accounts', account_id, 'client_id', 'client', client_id FROM accounts
    UNION
    SELECT 'bank_users', user_id, 'client_id', 'client', client_id FROM bank_users
    UNION
    SELECT 'bank_transactions', transaction_id, unnest(['from_account_id', 'to_account_id']),
           'account', unnest([from_account_id, to_account_id])
    FROM bank_transactions
),
parents(parent, missing_id) AS (
    SELECT 'department', department_id FROM departments
    UNION ALL SELECT 'employee', employee_id FROM employees
    UNION ALL SELECT 'client', client_id FROM bank_clients
    UNION ALL SELECT 'account', account_id FROM accounts
)
SELECT table_name, column_name, row_id, missing_id
FROM links ANTI JOIN parents USING (parent, missing_id)
WHERE missing_id IS NOT NULL
