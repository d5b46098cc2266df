-- Valid trips: ISO local times with a T parsed, distance > 0, fare >= 0, start < end.
SELECT tripId, driverId, vehicleType, st AS startTime, et AS endTime, startLocation, endLocation,
       distanceKm, fareAmount, paymentMethod, customerRating,
       (floor(epoch_us(et) / 1000000) - floor(epoch_us(st) / 1000000)) / 60.0 AS tripDurationMinutes,
       CAST(st AS DATE) AS tripDate
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
         THEN try_cast(startTime AS TIMESTAMP) END AS st,
    CASE WHEN regexp_full_match(endTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
         THEN try_cast(endTime AS TIMESTAMP) END AS et
  FROM trips) t
WHERE distanceKm > 0 AND fareAmount >= 0 AND st < et
