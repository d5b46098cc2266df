-- Total fare per start date of valid trips.
SELECT tripDate, sum(fareAmount) AS totalRevenue FROM ({valid_trips}) v GROUP BY 1
