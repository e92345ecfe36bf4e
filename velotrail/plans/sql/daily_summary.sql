-- One-row summary of the daily mart.
WITH ${trips},
daily AS (
    SELECT
        started_date AS trip_date,
        CAST(count(*) AS BIGINT) AS total_trips,
        CAST(count(*) FILTER (WHERE member_casual = 'member') AS BIGINT) AS member_trips,
        CAST(count(*) FILTER (WHERE member_casual = 'casual') AS BIGINT) AS casual_trips,
        CAST(CAST((2 * sum(CAST(micros AS HUGEINT)) + count(*) * 600000) // (2 * count(*) * 600000) AS DECIMAL(18, 0)) * 0.01
             AS DECIMAL(18, 2)) AS avg_trip_duration_minutes
    FROM trips
    GROUP BY started_date
)
SELECT CAST(count(*) AS BIGINT) AS mart_trips_daily_rows,
    CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips,
    min(trip_date) AS first_trip_date, max(trip_date) AS last_trip_date
FROM daily
