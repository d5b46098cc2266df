-- BOOKED meetings starting 15 to 16 minutes after 2024-03-15 08:45 UTC.
SELECT s.reservation_id AS reservationId, s.employee_id AS employeeId, e.name AS employeeName, e.email AS employeeEmail,
       m.room_name AS roomName, CAST(coalesce(m.floor, 0) AS INT) AS floor, s.start_time AS startTime,
       s.end_time AS endTime, s.special_requirements AS specialRequirements
FROM reservations s JOIN employees e ON s.employee_id = e.employee_id JOIN rooms m ON s.room_id = m.room_id
WHERE s.status = 'BOOKED' AND s.start_time BETWEEN TIMESTAMPTZ '2024-03-15 09:00:00+00' AND TIMESTAMPTZ '2024-03-15 09:01:00+00'
