-- Orders past cursor 0.
SELECT count(*) AS row_count, max(order_id) AS max_order_id FROM shop_orders WHERE order_id > 0
