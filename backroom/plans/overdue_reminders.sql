-- First run (empty log): every overdue loan gets its first reminder.
SELECT allocation_id, employee_id,
       CAST(floor(date_diff('second', expected_return_at, TIMESTAMPTZ '2024-03-15 09:00:00+00') / 86400) AS BIGINT)
         AS days_overdue, true AS first_reminder
FROM allocations WHERE returned_at IS NULL AND expected_return_at < TIMESTAMPTZ '2024-03-15 09:00:00+00'
