-- Older daily mart: trips and unrounded mean whole-second minutes per date, month and rider type.
WITH ${trips}
SELECT started_date, started_month, member_casual AS rider_type,
    CAST(count(*) AS BIGINT) AS trips, (CAST(sum(duration_seconds) AS DOUBLE) / count(duration_seconds)) / 60 AS avg_trip_minutes
FROM trips
GROUP BY started_date, started_month, member_casual
