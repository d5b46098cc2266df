-- Return requests in order: the first valid return of an open loan is accepted.
WITH r AS (
  SELECT request_seq, try_cast(regexp_extract(path, '^/api/allocations/([0-9]+)/return$', 1) AS BIGINT) AS allocation_id,
         upper({{text:conditionOnReturn}}) AS condition,
         ({{isobj}} AND coalesce(upper({{text:conditionOnReturn}}) IN ('GOOD', 'DAMAGED'), false)) AS valid
  FROM api_requests WHERE method = 'PATCH' AND regexp_matches(path, '^/api/allocations/[0-9]+/return$')),
j AS (SELECT r.*, a.allocation_id IS NOT NULL AS found, a.returned_at IS NOT NULL AS was_returned
      FROM r LEFT JOIN allocations a ON r.allocation_id = a.allocation_id),
f AS (SELECT allocation_id, min(request_seq) AS s FROM j WHERE valid AND found AND NOT was_returned GROUP BY 1)
SELECT j.request_seq, j.allocation_id, j.condition,
       CASE WHEN NOT valid THEN 'InvalidRequest' WHEN NOT found THEN 'AllocationNotFound'
            WHEN was_returned OR j.request_seq <> f.s THEN 'AlreadyReturned' END AS reject_reason,
       CASE WHEN valid AND found AND NOT was_returned AND j.request_seq = f.s
            THEN CASE j.condition WHEN 'GOOD' THEN 'AVAILABLE' ELSE 'ON_HOLD' END END AS equipment_status
FROM j LEFT JOIN f ON j.allocation_id = f.allocation_id
