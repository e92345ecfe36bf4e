-- Not-null checks on the clean trips.
WITH ${trips}
SELECT column_name, null_rows, null_rows = 0 AS passed
FROM (
    SELECT 'ride_id' AS column_name, CAST(count(*) FILTER (WHERE ride_id IS NULL) AS BIGINT) AS null_rows FROM trips
    UNION ALL
    SELECT 'started_at', CAST(count(*) FILTER (WHERE started_at IS NULL) AS BIGINT) FROM trips
)
