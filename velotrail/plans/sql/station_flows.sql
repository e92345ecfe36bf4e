-- Trips and unrounded mean minutes per start and end station pair, busiest first.
WITH ${trips}
SELECT start_station_name, end_station_name, CAST(count(*) AS BIGINT) AS trips,
    (CAST(sum(duration_seconds) AS DOUBLE) / count(duration_seconds)) / 60 AS avg_trip_minutes
FROM trips
WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY start_station_name, end_station_name
ORDER BY trips DESC, start_station_name, end_station_name
