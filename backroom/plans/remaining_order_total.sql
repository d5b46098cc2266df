-- Remaining amount per customer from each order to the last.
SELECT order_id, customer_id,
       sum(coalesce(amount, 0.0)) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining_amount
FROM shop_orders
