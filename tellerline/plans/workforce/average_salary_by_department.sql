-- The mean is taken in whole cents, because dividing decimals gives a float here.
WITH payrolls AS (
    SELECT name, (sum(salary) * 100)::HUGEINT AS cents, count(*) AS staff
    FROM employees JOIN departments USING (department_id)
    GROUP BY name
)
SELECT name AS department,
       ((sign(cents) * ((2 * abs(cents) + staff) // (2 * staff)))::BIGINT * 0.01)::DECIMAL(10, 2)
           AS avg_salary
FROM payrolls
