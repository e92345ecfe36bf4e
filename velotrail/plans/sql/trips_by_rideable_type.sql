-- Trips and unrounded mean minutes per calendar month and rideable type.
WITH typed AS (
    SELECT
        source_month,
        nullif(rideable_type, '') AS rideable_type,
        CAST(nullif(started_at, '') AS TIMESTAMP) AS started_at,
        CAST(nullif(ended_at, '') AS TIMESTAMP) AS ended_at
    FROM trips_raw
),
trips AS (
    SELECT
        rideable_type,
        CAST(date_trunc('month', started_at) AS DATE) AS started_month,
        CAST((epoch_us(ended_at) - epoch_us(started_at) + 500000) // 1000000 AS BIGINT) AS duration_seconds
    FROM typed
    WHERE epoch_us(ended_at) - epoch_us(started_at) BETWEEN 60000000 AND 86400000000
)
SELECT started_month, rideable_type, CAST(count(*) AS BIGINT) AS trips, (CAST(sum(duration_seconds) AS DOUBLE) / count(duration_seconds)) / 60 AS avg_trip_minutes
FROM trips
GROUP BY started_month, rideable_type
ORDER BY started_month, rideable_type NULLS LAST
