SELECT first_name, last_name, salary FROM employees
