-- Route and verdict per logged request.
WITH r AS (
  SELECT request_seq, body,
    CASE WHEN method = 'POST' AND path = '/api/reservations' THEN 'book'
         WHEN method = 'PUT' AND regexp_matches(path, '^/api/reservations/[0-9]+$') THEN 'amend'
         WHEN method = 'DELETE' AND regexp_matches(path, '^/api/reservations/[0-9]+$') THEN 'cancel'
         WHEN method = 'POST' AND path = '/api/allocations' THEN 'allocate'
         WHEN method = 'PATCH' AND regexp_matches(path, '^/api/allocations/[0-9]+/return$') THEN 'return'
         WHEN method = 'PATCH' AND regexp_matches(path, '^/api/equipment/[0-9]+/status$') THEN 'equipment_status'
         WHEN method = 'POST' AND path = '/api/users' THEN 'user'
         WHEN method = 'POST' AND path = '/api/employees' THEN 'employee'
         WHEN method = 'POST' AND path = '/api/meeting-rooms' THEN 'room'
         ELSE 'unknown' END AS route,
    try_cast(regexp_extract(path, '^/api/[a-z-]+/([0-9]+)(/[a-z]+)?$', 1) AS BIGINT) AS pid
  FROM api_requests)
SELECT request_seq, route, CASE WHEN route IN ('amend', 'cancel', 'return', 'equipment_status') THEN pid END AS target_id,
  CASE WHEN route = 'unknown' THEN 'UnknownRoute'
       WHEN route <> 'cancel' AND NOT {{isobj}} THEN 'InvalidJson'
       WHEN route = 'book' AND ({{int:roomId}} IS NULL OR {{int:bookedBy}} IS NULL OR {{int:employeeId}} IS NULL
            OR {{time:startTime}} IS NULL OR {{time:endTime}} IS NULL OR {{text:purpose}} IS NULL) THEN 'MissingField'
       WHEN route IN ('amend', 'equipment_status') AND {{text:status}} IS NULL THEN 'MissingField'
       WHEN route = 'allocate' AND ({{int:equipmentId}} IS NULL OR {{int:employeeId}} IS NULL
            OR {{time:expectedReturnAt}} IS NULL) THEN 'MissingField'
       WHEN route = 'return' AND {{text:conditionOnReturn}} IS NULL THEN 'MissingField'
       WHEN route = 'user' AND ({{text:email}} IS NULL OR {{text:role}} IS NULL) THEN 'MissingField'
       WHEN route = 'employee' AND ({{text:name}} IS NULL OR {{text:department}} IS NULL OR {{text:email}} IS NULL)
            THEN 'MissingField'
       WHEN route = 'room' AND {{text:roomName}} IS NULL THEN 'MissingField' END AS reject_reason
FROM r
