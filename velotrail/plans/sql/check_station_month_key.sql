-- Batch-and-station keys found in more than one per-batch station row.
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
)
SELECT source_month || '|' || start_station_name AS station_month_key, CAST(count(*) AS BIGINT) AS rows
FROM monthly
WHERE source_month IS NOT NULL AND start_station_name IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
