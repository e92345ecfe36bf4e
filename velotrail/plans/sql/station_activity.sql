-- All-time station mart with percent of all station starts, rounded half up to 4 places.
WITH ${trips},
monthly AS (
    SELECT
        source_month,
        start_station_name,
        CAST(count(*) AS BIGINT) AS trip_starts,
        CAST(count(*) FILTER (WHERE member_casual = 'member') AS BIGINT) AS member_trip_starts,
        CAST(count(*) FILTER (WHERE member_casual = 'casual') AS BIGINT) AS casual_trip_starts,
        min(started_at) AS first_trip_started_at,
        max(started_at) AS last_trip_started_at
    FROM trips
    WHERE start_station_name IS NOT NULL
    GROUP BY source_month, start_station_name
),
per_station AS (
    SELECT
        start_station_name,
        CAST(sum(trip_starts) AS BIGINT) AS trip_starts,
        CAST(sum(member_trip_starts) AS BIGINT) AS member_trip_starts,
        CAST(sum(casual_trip_starts) AS BIGINT) AS casual_trip_starts,
        min(first_trip_started_at) AS first_trip_started_at,
        max(last_trip_started_at) AS last_trip_started_at
    FROM monthly
    GROUP BY start_station_name
),
activity AS (
    SELECT
        start_station_name,
        trip_starts,
        member_trip_starts,
        casual_trip_starts,
        CAST(CAST((2 * CAST(trip_starts AS HUGEINT) * 1000000 + t.total) // (2 * t.total) AS DECIMAL(18, 0)) * 0.0001
             AS DECIMAL(18, 4)) AS pct_of_all_trip_starts,
        first_trip_started_at,
        last_trip_started_at
    FROM per_station, (SELECT CAST(sum(trip_starts) AS HUGEINT) AS total FROM per_station) AS t
)
SELECT * FROM activity
