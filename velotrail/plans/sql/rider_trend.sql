-- Daily trips and mean minutes per rider type inside the analysis window.
WITH ${trips},
trend AS (
    SELECT
        started_date,
        member_casual AS rider_type,
        CAST(count(*) AS BIGINT) AS trips,
        (CAST(sum(duration_seconds) AS DOUBLE) / count(duration_seconds)) / 60 AS avg_trip_minutes
    FROM trips
    WHERE started_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
    GROUP BY started_date, member_casual
)
SELECT * FROM trend ORDER BY started_date, rider_type NULLS LAST
