WITH staff AS (
    SELECT *, unnest(range(TIMESTAMP '2023-03-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH)) AS t
    FROM employees
),
placed AS (
    SELECT t,
           coalesce(
               (SELECT arg_max([new_department_id], (movement_date, movement_id))
                FROM employee_department_movements AS m
                WHERE m.employee_id = s.employee_id AND movement_date <= t),
               (SELECT arg_min([old_department_id], (movement_date, movement_id))
                FROM employee_department_movements AS m
                WHERE m.employee_id = s.employee_id),
               [department_id]
           )[1] AS department_id,
           (SELECT coalesce(list(h.status), [])
            FROM employee_status_history AS h
            WHERE h.employee_id = s.employee_id
              AND h.start_date <= t AND (end_date IS NULL OR end_date > t)) AS statuses
    FROM staff AS s
    WHERE start_date <= t
),
grid AS (
    SELECT department_id,
           unnest(range(TIMESTAMP '2023-03-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH)) AS t
    FROM departments
)
SELECT t::DATE AS month_start, department_id, count(statuses) AS headcount,
       count(*) FILTER (list_has_any(statuses, ['vacation', 'sick', 'maternity'])) AS on_leave
FROM grid
LEFT JOIN (FROM placed WHERE NOT list_contains(statuses, 'dismissed')) USING (t, department_id)
GROUP BY ALL
