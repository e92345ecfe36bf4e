-- Trips per month by file batch against by calendar month of the start.
WITH ${trips},
tagged AS (
    SELECT source_month AS month, 1 AS b, 0 AS c FROM trips
    UNION ALL
    SELECT strftime(started_month, '%Y%m'), 0, 1 FROM trips
)
SELECT month, CAST(sum(b) AS BIGINT) AS batch_trips, CAST(sum(c) AS BIGINT) AS calendar_trips
FROM tagged GROUP BY month
