-- Accounts from user requests; e-mails match ignoring case and surrounding spaces.
WITH r AS (
  SELECT request_seq, {{text:email}} AS email, {{text:role}} AS role,
         ({{isobj}} AND {{text:email}} IS NOT NULL AND coalesce({{text:role}} IN ('SYSTEM_ADMIN', 'RECEPTION_STAFF',
          'INVENTORY_STAFF', 'MAINTENANCE_STAFF', 'ADMIN_STAFF', 'ROOM_SERVICE'), false)) AS valid
  FROM api_requests WHERE method = 'POST' AND path = '/api/users'),
e AS (SELECT lower(trim(email)) AS k, min(employee_id) AS employee_id FROM employees GROUP BY 1),
j AS (SELECT r.*, e.employee_id AS emp,
             CASE WHEN NOT valid THEN 'InvalidRequest' WHEN e.employee_id IS NULL THEN 'EmployeeNotFound' END AS reason
      FROM r LEFT JOIN e ON lower(trim(r.email)) = e.k)
SELECT request_seq, CASE WHEN reason IS NULL THEN emp END AS employee_id, role,
       CASE WHEN reason IS NULL THEN true END AS is_active, reason AS reject_reason,
       CASE WHEN reason IS NULL THEN request_seq END AS user_id
FROM j
