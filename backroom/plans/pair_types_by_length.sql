-- Ordered pairs of type names where the first is at least as long.
SELECT a.type_name AS a, b.type_name AS b FROM equipment_types a, equipment_types b
WHERE length(a.type_name) >= length(b.type_name)
