SELECT seq, employee_id,
       coalesce(lag(r.department_id) OVER (PARTITION BY employee_id ORDER BY seq), e.department_id)
           AS old_department_id,
       r.department_id AS new_department_id,
       date_trunc('second', ts) AS movement_date
FROM (SELECT DISTINCT * FROM change_requests WHERE kind = 'move_employee') AS r
JOIN employees AS e USING (employee_id)
WHERE r.department_id IN (SELECT department_id FROM departments)
