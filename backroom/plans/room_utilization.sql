-- Reserved minutes per room, day and status; a reservation is cut at midnight (UTC).
WITH r AS (SELECT room_id, status, epoch(start_time) AS s, epoch(end_time) AS e FROM reservations WHERE start_time < end_time),
     d AS (SELECT *, unnest(generate_series(CAST(floor(s / 86400) AS BIGINT), CAST(ceil(e / 86400) AS BIGINT) - 1)) AS n FROM r)
SELECT room_id, CAST(DATE '1970-01-01' + CAST(n AS INTEGER) AS DATE) AS day, status,
       sum(least(e, (n + 1) * 86400) - greatest(s, n * 86400)) / 60 AS booked_minutes
FROM d GROUP BY room_id, n, status
