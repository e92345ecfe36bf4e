-- The 17 declared checks over the landing, trip, station and daily tables.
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
),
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
),
checks AS (
    SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'source_month' AS column_name,
        (SELECT count(*) FROM trips_raw WHERE source_month IS NULL) AS failures
    UNION ALL SELECT 'trips_raw', 'not_null', 'ride_id', (SELECT count(*) FROM trips_raw WHERE ride_id IS NULL)
    UNION ALL SELECT 'trips_raw', 'not_null', 'started_at', (SELECT count(*) FROM trips_raw WHERE started_at IS NULL)
    UNION ALL SELECT 'trips', 'not_null', 'ride_id', (SELECT count(*) FROM trips WHERE ride_id IS NULL)
    UNION ALL SELECT 'trips', 'not_null', 'started_at', (SELECT count(*) FROM trips WHERE started_at IS NULL)
    UNION ALL SELECT 'trips', 'unique', 'ride_id',
        (SELECT count(*) FROM (SELECT ride_id FROM trips WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1))
    UNION ALL SELECT 'trips', 'accepted_values', 'member_casual',
        (SELECT count(DISTINCT member_casual) FROM trips WHERE member_casual NOT IN ('member', 'casual'))
    UNION ALL SELECT 'station_monthly', 'not_null', 'source_month', (SELECT count(*) FROM monthly WHERE source_month IS NULL)
    UNION ALL SELECT 'station_monthly', 'not_null', 'start_station_name',
        (SELECT count(*) FROM monthly WHERE start_station_name IS NULL)
    UNION ALL SELECT 'station_monthly', 'not_null', 'trip_starts', (SELECT count(*) FROM monthly WHERE trip_starts IS NULL)
    UNION ALL SELECT 'station_monthly', 'unique', 'source_month|start_station_name',
        (SELECT count(*) FROM (SELECT source_month || '|' || start_station_name AS k FROM monthly
                               WHERE source_month IS NOT NULL AND start_station_name IS NOT NULL
                               GROUP BY k HAVING count(*) > 1))
    UNION ALL SELECT 'daily_trips', 'not_null', 'trip_date', (SELECT count(*) FROM daily WHERE trip_date IS NULL)
    UNION ALL SELECT 'daily_trips', 'not_null', 'total_trips', (SELECT count(*) FROM daily WHERE total_trips IS NULL)
    UNION ALL SELECT 'daily_trips', 'unique', 'trip_date',
        (SELECT count(*) FROM (SELECT trip_date FROM daily WHERE trip_date IS NOT NULL GROUP BY trip_date HAVING count(*) > 1))
    UNION ALL SELECT 'station_activity', 'not_null', 'start_station_name',
        (SELECT count(*) FROM activity WHERE start_station_name IS NULL)
    UNION ALL SELECT 'station_activity', 'not_null', 'trip_starts', (SELECT count(*) FROM activity WHERE trip_starts IS NULL)
    UNION ALL SELECT 'station_activity', 'unique', 'start_station_name',
        (SELECT count(*) FROM (SELECT start_station_name FROM activity WHERE start_station_name IS NOT NULL
                               GROUP BY start_station_name HAVING count(*) > 1))
)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
