-- Start dates whose trips came in two or more batches.
WITH ${trips}
SELECT started_date, CAST(count(DISTINCT source_month) AS BIGINT) AS batches, CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY started_date HAVING count(DISTINCT source_month) >= 2
