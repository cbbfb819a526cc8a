WITH days AS (
    SELECT employee_id, status,
           unnest(generate_series(start_date::DATE, least(end_date::DATE, DATE '2024-02-29'),
                                  INTERVAL 1 DAY)) AS day
    FROM employee_status_history
    WHERE status IN ('vacation', 'sick', 'maternity')
)
SELECT employee_id, year(day)::INTEGER AS leave_year,
       (count(DISTINCT day) FILTER (status = 'vacation'))::INTEGER AS vacation_days,
       (count(DISTINCT day) FILTER (status = 'sick'))::INTEGER AS sick_days,
       (count(DISTINCT day) FILTER (status = 'maternity'))::INTEGER AS maternity_days,
       count(DISTINCT day)::INTEGER AS absent_days
FROM days
GROUP BY ALL
