-- Mean and exact interpolated median of whole-second durations in minutes per rider type.
WITH ${trips}
SELECT member_casual AS rider_type,
    (CAST(sum(duration_seconds) AS DOUBLE) / count(duration_seconds)) / 60 AS avg_duration_minutes,
    CAST(median(duration_seconds) AS DOUBLE) / 60 AS median_duration_minutes
FROM trips GROUP BY member_casual ORDER BY rider_type NULLS LAST
