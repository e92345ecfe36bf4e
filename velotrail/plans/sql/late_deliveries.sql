-- Per batch: trips, the overnight tail from the previous month, and trips that arrived late.
WITH ${trips}
SELECT source_month, CAST(count(*) AS BIGINT) AS trips,
    CAST(count(*) FILTER (WHERE started_date = CAST(strptime(source_month, '%Y%m') AS DATE) - 1) AS BIGINT) AS overnight_trips,
    CAST(count(*) FILTER (WHERE started_date < CAST(strptime(source_month, '%Y%m') AS DATE) - 1) AS BIGINT) AS late_trips
FROM trips
GROUP BY source_month
