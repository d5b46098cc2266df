-- Valid trips per payment method.
SELECT paymentMethod, count(*) AS trip_count FROM ({valid_trips}) v GROUP BY 1
