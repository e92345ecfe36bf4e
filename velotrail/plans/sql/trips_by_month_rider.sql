-- Trips per calendar month and rider type.
WITH ${trips}
SELECT started_month, member_casual AS rider_type, CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY started_month, member_casual ORDER BY started_month, rider_type NULLS LAST
