-- Unoccupied BOOKED meetings that started before 2024-03-15 08:45 UTC.
SELECT s.reservation_id, s.room_id, s.employee_id, m.room_name AS roomName, CAST(coalesce(m.floor, 0) AS INT) AS floor,
       TIMESTAMPTZ '2024-03-15 09:00:00+00' AS autoReleasedAt
FROM reservations s JOIN employees e ON s.employee_id = e.employee_id JOIN rooms m ON s.room_id = m.room_id
WHERE s.status = 'BOOKED' AND NOT s.is_occupied AND s.start_time < TIMESTAMPTZ '2024-03-15 08:45:00+00'
