-- Trips per hour of day of the start.
WITH ${trips}
SELECT CAST(hour(started_at) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY 1 ORDER BY 1
