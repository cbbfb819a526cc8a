WITH destinations AS (
    SELECT DISTINCT employee_id, new_department_id FROM employee_department_movements
)
SELECT employee_id FROM destinations GROUP BY employee_id HAVING count(*) = 1
