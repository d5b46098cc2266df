-- One wide row per order line with its order and shopper.
SELECT c.customer_id, c.name, c.email, c.city, o.order_id, o.order_date, o.amount,
       l.item_id, l.product_name, l.quantity
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id JOIN shoppers c ON o.customer_id = c.customer_id
