-- Rejected trips per start day (null if the time is unreadable) and first failed rule.
SELECT CAST(st AS DATE) AS tripDate,
       CASE WHEN distanceKm IS NULL OR distanceKm <= 0 THEN 'distanceKm > 0'
            WHEN fareAmount IS NULL OR fareAmount < 0 THEN 'fareAmount >= 0'
            WHEN st IS NULL OR et IS NULL OR st >= et THEN 'startTime < endTime' END AS failed_rule,
       count(*) AS rejected_trips
FROM (
  SELECT distanceKm, fareAmount,
    CASE WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
         THEN try_cast(startTime AS TIMESTAMP) END AS st,
    CASE WHEN regexp_full_match(endTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
         THEN try_cast(endTime AS TIMESTAMP) END AS et
  FROM trips) t
GROUP BY 1, 2 HAVING failed_rule IS NOT NULL
