SELECT * FROM employees WHERE regexp_matches(concat(first_name, middle_name, last_name), '[lL]')
