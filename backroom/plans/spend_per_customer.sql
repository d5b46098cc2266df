-- Order total per shopper with orders.
SELECT c.customer_id, c.name, sum(o.amount) AS totalSpent
FROM shoppers c JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY c.customer_id, c.name
