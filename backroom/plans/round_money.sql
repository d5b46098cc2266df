-- Amount rounded to 0.05, then to cents, halves up.
SELECT order_id, amount, floor(floor(amount / 0.05 + 0.5) * 0.05 * 100 + 0.5) / 100 AS rounded FROM shop_orders
