WITH requests AS (
    SELECT DISTINCT seq, ts, employee_id, department_id
    FROM change_requests
    WHERE kind = 'move_employee'
),
logged AS (
    SELECT seq,
           (SELECT coalesce(max(movement_id), 0) FROM employee_department_movements)
               + row_number() OVER (ORDER BY seq) AS movement_id,
           coalesce(lag(r.department_id) OVER (PARTITION BY employee_id ORDER BY seq),
                    e.department_id) AS old_department_id,
           r.department_id AS new_department_id,
           date_trunc('second', ts) AS movement_date
    FROM requests AS r JOIN employees AS e USING (employee_id)
    WHERE r.department_id IN (SELECT department_id FROM departments)
)
SELECT seq,
       if(movement_id IS NULL AND employee_id IN (SELECT employee_id FROM employees), -1, 0)
           AS code,
       employee_id, movement_id, old_department_id, new_department_id, movement_date
FROM requests LEFT JOIN logged USING (seq)
