-- Created and returned loan events with their dimensions.
SELECT 'AllocationCreatedEvent' AS event, a.allocation_id, a.employee_id AS employeeId, e.name AS employeeName,
       e.email AS employeeEmail, t.type_name AS equipmentType, q.serial_number AS equipmentSerial,
       a.allocated_at AS event_time, a.expected_return_at AS expectedReturnAt, CAST(NULL AS VARCHAR) AS condition
FROM allocations a JOIN employees e USING (employee_id) JOIN equipment q USING (equipment_id) JOIN equipment_types t USING (type_id)
UNION ALL
SELECT 'AllocationReturnedEvent', a.allocation_id, a.employee_id, e.name, e.email, t.type_name, q.serial_number,
       a.returned_at, a.expected_return_at, upper(a.condition_on_return)
FROM allocations a JOIN employees e USING (employee_id) JOIN equipment q USING (equipment_id) JOIN equipment_types t USING (type_id)
WHERE a.returned_at IS NOT NULL
