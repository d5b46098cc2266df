-- BOOKED reservations overlapping another BOOKED one of the same room.
SELECT a.reservation_id, a.room_id, count(*) AS conflicts
FROM reservations a JOIN reservations b ON a.room_id = b.room_id AND a.reservation_id <> b.reservation_id
 AND a.start_time < b.end_time AND a.end_time > b.start_time
WHERE a.status = 'BOOKED' AND b.status = 'BOOKED'
GROUP BY a.reservation_id, a.room_id
