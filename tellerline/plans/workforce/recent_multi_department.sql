WITH destinations AS (
    SELECT DISTINCT employee_id, new_department_id
    FROM employee_department_movements
    WHERE movement_date >= TIMESTAMP '2023-12-31 12:00:00'
)
SELECT employee_id, count(*) AS dept_count FROM destinations GROUP BY ALL HAVING dept_count > 1
