-- Active accounts with their employee's name and e-mail.
WITH r AS (
  SELECT request_seq, {{text:email}} AS email, {{text:role}} AS role
  FROM api_requests WHERE method = 'POST' AND path = '/api/users'
    AND {{isobj}} AND {{text:email}} IS NOT NULL AND coalesce({{text:role}} IN ('SYSTEM_ADMIN', 'RECEPTION_STAFF',
        'INVENTORY_STAFF', 'MAINTENANCE_STAFF', 'ADMIN_STAFF', 'ROOM_SERVICE'), false)),
e AS (SELECT lower(trim(email)) AS k, min(employee_id) AS employee_id FROM employees GROUP BY 1)
SELECT m.employee_id, m.name, m.email, r.role
FROM r JOIN e ON lower(trim(r.email)) = e.k JOIN employees m ON m.employee_id = e.employee_id
