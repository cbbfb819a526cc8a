WITH moves AS (
    SELECT *, row_number() OVER history AS place, lag(new_department_id) OVER history AS came_from
    FROM (SELECT DISTINCT * FROM employee_department_movements)
    WHERE employee_id IN (SELECT employee_id FROM employees)
    WINDOW history AS (PARTITION BY employee_id ORDER BY movement_date, movement_id)
),
starts AS (
    SELECT employee_id, 0 AS place, start_date AS from_date,
           if(movement_id IS NULL, department_id, old_department_id) AS department_id
    FROM employees LEFT JOIN (SELECT * FROM moves WHERE place = 1) USING (employee_id)
    UNION ALL
    SELECT employee_id, place, movement_date, new_department_id
    FROM moves
    WHERE new_department_id IS DISTINCT FROM if(place = 1, old_department_id, came_from)
)
SELECT employee_id, (row_number() OVER history)::INTEGER AS stint_no, department_id, from_date,
       lead(from_date) OVER history AS to_date
FROM starts
WINDOW history AS (PARTITION BY employee_id ORDER BY place)
