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
)
SELECT seq,
       nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(middle_name, '') AS middle_name, nullif(address, '') AS address,
       nullif(mobile_phone, '') AS mobile_phone, nullif(email, '') AS email,
       nullif(position, '') AS position, department_id, manager_id, salary, start_date,
       'active' AS status,
       coalesce(salary_text <> '' AND salary IS NULL OR start_text <> '' AND start_date IS NULL,
                false) AS unreadable
FROM hirings
