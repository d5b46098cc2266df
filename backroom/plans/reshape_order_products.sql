-- Reshaped product-name lists per order.
WITH l AS (SELECT order_id, coalesce(list(product_name ORDER BY item_id) FILTER (WHERE product_name IS NOT NULL), [])
           AS a FROM order_lines GROUP BY order_id)
SELECT order_id, list_concat(['START'], a, ['END']) AS wrapped, list_reverse(a) AS reversed,
       list_sort(a) AS sorted_names, list_concat(a, list_reverse(a)) AS mirrored, array_to_string(a, ', ') AS joined
FROM l
