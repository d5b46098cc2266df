-- Amount per customer and quantity per product.
SELECT 'customer' AS dimension, CAST(customer_id AS VARCHAR) AS member, sum(amount) AS total
FROM shop_orders GROUP BY customer_id
UNION ALL
SELECT 'product', product_name, CAST(sum(quantity) AS DOUBLE) FROM order_lines GROUP BY product_name
