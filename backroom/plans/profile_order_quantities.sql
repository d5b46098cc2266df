-- Profile of each order's quantity list in item order.
WITH l AS (SELECT order_id, list(quantity ORDER BY item_id) FILTER (WHERE quantity IS NOT NULL) AS q
           FROM order_lines GROUP BY order_id)
SELECT order_id, CAST(len(coalesce(q, [])) AS INT) AS n, q[1] AS first_q, q[-1] AS last_q,
       coalesce(list_contains(q, 1), false) AS has_needle,
       CAST(coalesce(list_position(q, 1), 0) - 1 AS INT) AS needle_pos,
       CAST(coalesce(list_max(q), 0) AS INT) AS max_q
FROM l
