SELECT DISTINCT *
FROM employee_department_movements
WHERE employee_id IN (SELECT employee_id FROM change_requests WHERE kind = 'move_employee')
