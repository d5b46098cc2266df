-- Per equipment type: returned loans, mean days until return, share returned late.
SELECT e.type_id, any_value(y.type_name) AS type_name, count(*) AS returned_loans,
       avg(epoch_us(a.returned_at) - epoch_us(a.allocated_at)) / 86400000000 AS avg_days,
       count(*) FILTER (a.returned_at > a.expected_return_at) / count(*) AS overdue_share
FROM allocations a
LEFT JOIN equipment e USING (equipment_id) LEFT JOIN equipment_types y USING (type_id)
WHERE a.returned_at IS NOT NULL GROUP BY e.type_id
