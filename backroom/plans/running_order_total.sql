-- Running amount per customer in commit order.
SELECT order_id, customer_id,
       sum(coalesce(amount, 0.0)) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM shop_orders
