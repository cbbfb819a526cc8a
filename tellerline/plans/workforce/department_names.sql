SELECT name FROM departments
