-- The equipment row named by each allocation request.
WITH r AS (SELECT request_seq, {{int:equipmentId}} AS equipment_id FROM api_requests
           WHERE method = 'POST' AND path = '/api/allocations')
SELECT r.request_seq, r.equipment_id, q.equipment_id IS NOT NULL AS found, q.serial_number, q.status
FROM r LEFT JOIN equipment q ON r.equipment_id = q.equipment_id WHERE r.equipment_id IS NOT NULL
