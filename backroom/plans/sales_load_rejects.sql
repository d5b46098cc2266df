-- Order lines and orders without a part in the denormalized sales.
SELECT 'order_lines' AS source, item_id AS id, CASE WHEN o.order_id IS NULL THEN 'OrderNotFound' ELSE 'ShopperNotFound' END AS reason, o.amount
FROM order_lines l LEFT JOIN shop_orders o USING (order_id)
WHERE o.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id)
UNION ALL
SELECT 'shop_orders', order_id, CASE WHEN unknown THEN 'ShopperNotFound' ELSE 'NoLines' END, amount
FROM (SELECT *, customer_id NOT IN (SELECT customer_id FROM shoppers) AS unknown FROM shop_orders)
WHERE unknown OR order_id NOT IN (SELECT order_id FROM order_lines)
