SELECT name AS department, sum(salary) AS total_salary
FROM employees JOIN departments USING (department_id)
GROUP BY department_id, name
ORDER BY total_salary, department
LIMIT 1
