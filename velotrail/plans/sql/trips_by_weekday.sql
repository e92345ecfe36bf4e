-- Trips per ISO weekday of the start, Monday first.
WITH ${trips}
SELECT CAST(isodow(started_at) AS INTEGER) AS day_of_week_num, strftime(started_at, '%a') AS day_of_week,
    CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY 1, 2 ORDER BY 1
