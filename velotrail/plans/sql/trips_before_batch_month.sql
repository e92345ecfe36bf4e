-- Per batch: trips, and those that started before the batch's month.
WITH ${trips}
SELECT source_month, CAST(count(*) AS BIGINT) AS trips,
    CAST(count(*) FILTER (WHERE started_date < CAST(strptime(source_month, '%Y%m') AS DATE)) AS BIGINT) AS early_trips
FROM trips GROUP BY source_month
