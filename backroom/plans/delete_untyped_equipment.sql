-- Equipment of unknown type, deleted unless a loan references it.
SELECT equipment_id, NOT EXISTS (SELECT 1 FROM allocations a WHERE a.equipment_id = q.equipment_id) AS deleted,
       CASE WHEN EXISTS (SELECT 1 FROM allocations a WHERE a.equipment_id = q.equipment_id) THEN 'Referenced' END AS reason
FROM equipment q WHERE type_id NOT IN (SELECT type_id FROM equipment_types)
