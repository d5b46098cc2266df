-- Free stretches: each begins at the range's start or at a booking's end that no other
-- booking covers, and lasts until the next booking or the range's end.
WITH p AS (SELECT TIMESTAMPTZ '2024-03-15 09:00:00Z' AS lo, TIMESTAMPTZ '2024-04-01 00:00:00Z' AS hi),
     b AS (SELECT room_id, start_time AS s, end_time AS e FROM reservations WHERE status = 'BOOKED' AND start_time < end_time),
     f AS (SELECT DISTINCT r.room_id, r.room_name, t.at AS free_from FROM rooms r
           JOIN (SELECT room_id, e AS at FROM b, p WHERE e > lo AND e < hi UNION ALL SELECT room_id, lo FROM rooms, p) t USING (room_id)
           WHERE r.status = 'AVAILABLE' AND NOT EXISTS (SELECT 1 FROM b WHERE b.room_id = r.room_id AND b.s <= t.at AND t.at < b.e))
SELECT room_id, room_name, free_from,
       least((SELECT hi FROM p), coalesce((SELECT min(s) FROM b WHERE b.room_id = f.room_id AND s > free_from), (SELECT hi FROM p))) AS free_until
FROM f
