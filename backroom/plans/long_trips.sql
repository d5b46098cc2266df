-- Trips longer than 10 km as they come.
SELECT vehicleType, distanceKm FROM trips WHERE distanceKm > 10
