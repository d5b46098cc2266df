-- Mean fare per directed route over valid trips.
SELECT startLocation, endLocation, avg(fareAmount) AS avgFare FROM ({valid_trips}) v GROUP BY 1, 2
