-- Doubled, even and summed quantity lists per order.
WITH l AS (SELECT order_id, coalesce(list(quantity ORDER BY item_id) FILTER (WHERE quantity IS NOT NULL), []) AS a
           FROM order_lines GROUP BY order_id)
SELECT order_id, list_transform(a, lambda x: x * 2) AS doubled, list_filter(a, lambda x: x % 2 = 0) AS evens,
       CAST(coalesce(list_sum(a), 0) AS BIGINT) AS total
FROM l
