-- Not-null checks on the landing table.
SELECT column_name, null_rows, null_rows = 0 AS passed
FROM (
    SELECT 'source_month' AS column_name, CAST(count(*) FILTER (WHERE source_month IS NULL) AS BIGINT) AS null_rows FROM trips_raw
    UNION ALL
    SELECT 'ride_id', CAST(count(*) FILTER (WHERE ride_id IS NULL) AS BIGINT) FROM trips_raw
    UNION ALL
    SELECT 'started_at', CAST(count(*) FILTER (WHERE started_at IS NULL) AS BIGINT) FROM trips_raw
)
