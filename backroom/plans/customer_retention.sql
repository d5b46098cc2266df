-- Customers by the week of their first order and the weeks in which they ordered later.
WITH w AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM shop_orders),
     f AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS first_week FROM w)
SELECT first_week, CAST((week - first_week) // 7 AS INT) AS weeks_later, count(*) AS customers,
       count(*) / (SELECT count(DISTINCT customer_id) FROM f g WHERE g.first_week = f.first_week) AS share
FROM f GROUP BY first_week, week
