-- Open loans due before 2024-03-15 09:00 UTC with complete days overdue.
SELECT allocation_id, equipment_id, employee_id, expected_return_at,
       CAST(floor(date_diff('second', expected_return_at, TIMESTAMPTZ '2024-03-15 09:00:00+00') / 86400) AS BIGINT)
         AS days_overdue
FROM allocations WHERE returned_at IS NULL AND expected_return_at < TIMESTAMPTZ '2024-03-15 09:00:00+00'
