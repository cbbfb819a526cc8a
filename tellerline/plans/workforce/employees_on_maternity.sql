SELECT employee_id, first_name, last_name
FROM employee_status_history AS period JOIN employees USING (employee_id)
WHERE period.status = 'maternity' AND end_date IS NULL
