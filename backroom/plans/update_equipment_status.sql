-- Equipment after the valid status changes; the latest change of an item wins.
WITH r AS (
  SELECT request_seq, try_cast(regexp_extract(path, '^/api/equipment/([0-9]+)/status$', 1) AS BIGINT) AS equipment_id,
         {{text:status}} AS status
  FROM api_requests WHERE method = 'PATCH' AND regexp_matches(path, '^/api/equipment/[0-9]+/status$')),
v AS (SELECT equipment_id, arg_max(status, request_seq) AS status FROM r
      WHERE status IN ('AVAILABLE', 'ALLOCATED', 'UNDER_MAINTENANCE', 'ON_HOLD') GROUP BY 1)
SELECT e.equipment_id, e.serial_number, e.type_id, coalesce(v.status, e.status) AS status,
       v.equipment_id IS NOT NULL AS changed
FROM equipment e LEFT JOIN v ON e.equipment_id = v.equipment_id
