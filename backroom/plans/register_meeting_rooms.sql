-- New rooms; names already taken (ignoring case) are refused.
WITH r AS (
  SELECT request_seq, {{text:roomName}} AS room_name,
         ({{isobj}} AND {{text:roomName}} IS NOT NULL
          AND ({{absent:floor}} OR {{int:floor}} IS NOT NULL) AND ({{absent:capacity}} OR {{int:capacity}} IS NOT NULL)
          AND {{bool:hasProjector}} IS NOT NULL AND {{bool:hasWhiteboard}} IS NOT NULL) AS valid
  FROM api_requests WHERE method = 'POST' AND path = '/api/meeting-rooms'),
j AS (SELECT r.*, lower(room_name) IN (SELECT lower(room_name) FROM rooms) AS taken FROM r),
f AS (SELECT lower(room_name) AS k, min(request_seq) AS s FROM j WHERE valid AND NOT coalesce(taken, false) GROUP BY 1)
SELECT j.request_seq, j.room_name,
       CASE WHEN NOT valid THEN 'InvalidRequest' WHEN taken OR j.request_seq <> f.s THEN 'RoomNameTaken' END AS reject_reason,
       CASE WHEN valid AND NOT taken AND j.request_seq = f.s THEN (SELECT max(room_id) FROM rooms) + j.request_seq END AS room_id
FROM j LEFT JOIN f ON lower(j.room_name) = f.k
