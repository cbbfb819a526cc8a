WITH RECURSIVE chains(employee_id, salary, above) AS (
    SELECT employee_id, salary, employee_id FROM employees
    UNION
    SELECT c.employee_id, c.salary, manager.employee_id
    FROM chains AS c
    JOIN employees AS e ON e.employee_id = c.above
    JOIN employees AS manager ON manager.employee_id = e.manager_id
),
tops AS (
    SELECT employee_id AS top_id
    FROM employees AS e
    WHERE NOT EXISTS (SELECT 1 FROM employees AS m WHERE m.employee_id = e.manager_id)
),
upward AS (
    SELECT employee_id, max(top_id) AS top_id, count(*) - 1 AS steps
    FROM chains LEFT JOIN tops ON top_id = above
    GROUP BY employee_id
),
downward AS (
    SELECT above AS employee_id, count(*) - 1 AS all_reports, sum(salary) AS team_payroll
    FROM chains
    GROUP BY above
)
SELECT employee_id, top_id, if(top_id IS NULL, NULL, steps)::INTEGER AS depth,
       (SELECT count(*) FROM employees AS e
        WHERE e.manager_id = upward.employee_id
          AND e.employee_id <> e.manager_id) AS direct_reports,
       all_reports, team_payroll
FROM upward JOIN downward USING (employee_id)
