-- Mean distance per vehicle type over valid trips.
SELECT vehicleType, avg(distanceKm) AS avgDistanceKm FROM ({valid_trips}) v GROUP BY vehicleType
