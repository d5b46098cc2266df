-- Orders above 500.
SELECT count(*) FILTER (WHERE amount > 500) AS high_value_count FROM shop_orders
