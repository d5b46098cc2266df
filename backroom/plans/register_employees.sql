-- New employees with ids after the largest existing one.
SELECT request_seq, {{text:name}} AS name, {{text:department}} AS department, {{text:email}} AS email,
       CASE WHEN NOT ({{isobj}} AND {{text:name}} IS NOT NULL AND {{text:department}} IS NOT NULL
                      AND {{text:email}} IS NOT NULL) THEN 'InvalidRequest' END AS reject_reason,
       CASE WHEN {{isobj}} AND {{text:name}} IS NOT NULL AND {{text:department}} IS NOT NULL AND {{text:email}} IS NOT NULL
            THEN (SELECT max(employee_id) FROM employees) + request_seq END AS employee_id
FROM api_requests WHERE method = 'POST' AND path = '/api/employees'
