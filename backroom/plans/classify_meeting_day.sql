-- Weekend when the UTC start date is a Saturday or Sunday.
SELECT reservation_id, CASE WHEN dayofweek(start_time) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind FROM reservations
