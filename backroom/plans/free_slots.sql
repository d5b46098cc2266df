-- Whether no BOOKED reservation of the room overlaps the requested interval.
WITH r AS (SELECT request_seq, {{int:roomId}} AS room_id, {{time:startTime}} AS start_time, {{time:endTime}} AS end_time
           FROM api_requests WHERE method = 'POST' AND path = '/api/reservations')
SELECT request_seq, room_id, start_time, end_time,
       NOT EXISTS (SELECT 1 FROM reservations s WHERE s.room_id = r.room_id AND s.status = 'BOOKED'
                   AND s.start_time < r.end_time AND s.end_time > r.start_time) AS free
FROM r WHERE room_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
