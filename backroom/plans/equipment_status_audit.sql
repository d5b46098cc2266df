-- Equipment with an open loan while available, none while allocated, or more than one.
SELECT equipment_id, serial_number, status, open_loans
FROM (SELECT e.*, (SELECT count(*) FROM allocations a WHERE a.equipment_id = e.equipment_id AND returned_at IS NULL) AS open_loans FROM equipment e)
WHERE open_loans > 1 OR (open_loans = 1 AND status = 'AVAILABLE') OR (open_loans = 0 AND status = 'ALLOCATED')
