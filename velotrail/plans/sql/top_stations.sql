-- The 20 start stations with the most trips, ties by name.
WITH ${trips}
SELECT start_station_name, CAST(count(*) AS BIGINT) AS trips
FROM trips WHERE start_station_name IS NOT NULL
GROUP BY start_station_name ORDER BY trips DESC, start_station_name LIMIT 20
