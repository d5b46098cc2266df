-- Whether each booking request's room exists and is available.
WITH r AS (SELECT request_seq, {{int:roomId}} AS room_id FROM api_requests
           WHERE method = 'POST' AND path = '/api/reservations')
SELECT r.request_seq, r.room_id, m.room_id IS NOT NULL AS room_exists, coalesce(m.status = 'AVAILABLE', false) AS room_available
FROM r LEFT JOIN rooms m ON r.room_id = m.room_id WHERE r.room_id IS NOT NULL
