SELECT * FROM employees WHERE start_date < TIMESTAMP '2019-03-01'
