WITH hirings AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(salary_text, ' *[+-]?\d+(\.\d+)? *')
                THEN TRY_CAST(round(TRY_CAST(salary_text AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
           END AS salary,
           CASE WHEN regexp_full_match(start_text, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d+)?)? *')
                THEN try_strptime(left(trim(start_text), 19), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
           END AS start_date
    FROM change_requests
    WHERE kind = 'add_employee'
),
hired AS (
    SELECT seq, salary, start_date,
           (SELECT coalesce(max(employee_id), 0) FROM employees) + row_number() OVER (ORDER BY seq)
               AS employee_id
    FROM hirings
    WHERE strlen(first_name) BETWEEN 1 AND 50 AND strlen(last_name) BETWEEN 1 AND 50
      AND coalesce(strlen(middle_name), 0) <= 50 AND address <> ''
      AND strlen(mobile_phone) BETWEEN 1 AND 20 AND coalesce(strlen(email), 0) <= 100
      AND strlen(position) BETWEEN 1 AND 100 AND salary IS NOT NULL AND start_date IS NOT NULL
      AND (department_id IS NULL OR department_id IN (SELECT department_id FROM departments))
      AND (manager_id IS NULL OR manager_id IN (SELECT employee_id FROM employees))
)
SELECT seq, if(hired.seq IS NULL, -1, 0) AS code, hired.employee_id, hired.salary, hired.start_date
FROM hirings LEFT JOIN hired USING (seq)
