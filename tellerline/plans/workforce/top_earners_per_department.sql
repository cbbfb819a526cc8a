SELECT name AS department, first_name, last_name, salary
FROM employees JOIN departments USING (department_id)
QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY salary DESC, employee_id) <= 5
