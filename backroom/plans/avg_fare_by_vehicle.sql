-- Mean fare per vehicle type over valid trips.
SELECT vehicleType, avg(fareAmount) AS avgFare FROM ({valid_trips}) v GROUP BY 1
