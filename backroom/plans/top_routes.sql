-- The five most frequent directed routes among valid trips.
SELECT startLocation, endLocation, count(*) AS count FROM ({valid_trips}) v GROUP BY 1, 2
ORDER BY count DESC, startLocation ASC NULLS FIRST, endLocation ASC NULLS FIRST LIMIT 5
