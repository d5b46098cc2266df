-- Shoppers per city.
SELECT city, count(*) AS count FROM shoppers GROUP BY city
