SELECT first_name, last_name,
       concat(lower(first_name), '.', lower(last_name), '@bank.example') AS email
FROM employees
