-- The first 20 trips by id, then every other column, nulls first.
SELECT * FROM trips ORDER BY tripId NULLS FIRST, driverId NULLS FIRST, vehicleType NULLS FIRST, startTime NULLS FIRST,
  endTime NULLS FIRST, startLocation NULLS FIRST, endLocation NULLS FIRST, distanceKm NULLS FIRST, fareAmount NULLS FIRST,
  paymentMethod NULLS FIRST, customerRating NULLS FIRST LIMIT 20
