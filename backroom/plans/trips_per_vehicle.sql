-- Valid trips per vehicle type.
SELECT vehicleType, count(*) AS trip_count FROM ({valid_trips}) v GROUP BY 1
