SELECT employee_id, first_name, last_name, period.status, period.start_date
FROM employee_status_history AS period JOIN employees USING (employee_id)
WHERE period.status = 'dismissed'
