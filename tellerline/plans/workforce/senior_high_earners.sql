SELECT first_name, last_name, salary
FROM employees
WHERE start_date < TIMESTAMP '2019-03-01' AND salary > 5000
ORDER BY nullif(first_name, '') DESC NULLS FIRST
