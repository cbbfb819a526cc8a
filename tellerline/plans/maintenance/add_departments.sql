WITH requests AS (
    SELECT DISTINCT seq, department_name FROM change_requests WHERE kind = 'add_department'
),
added AS (
    SELECT min(seq) AS seq, department_name AS name,
           (SELECT coalesce(max(department_id), 0) FROM departments)
               + row_number() OVER (ORDER BY min(seq)) AS department_id
    FROM requests
    WHERE strlen(department_name) BETWEEN 1 AND 100
      AND department_name NOT IN (SELECT name FROM departments)
    GROUP BY department_name
)
SELECT seq, if(name IS NULL, -1, 0) AS code, department_id, name
FROM requests LEFT JOIN added USING (seq)
