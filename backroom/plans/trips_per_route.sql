-- Valid trips per directed route.
SELECT startLocation, endLocation, count(*) AS count FROM ({valid_trips}) v GROUP BY 1, 2
