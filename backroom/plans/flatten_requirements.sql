-- One labelled row per requirement listed in a reservation.
SELECT reservation_id, CAST(i - 1 AS INT) AS position, CAST(reservation_id AS VARCHAR) || ' : ' || p[i] AS label
FROM (SELECT reservation_id, string_split(special_requirements, ', ') AS p FROM reservations
      WHERE special_requirements IS NOT NULL), range(1, len(p) + 1) t(i)
