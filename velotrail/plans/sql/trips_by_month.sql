-- Trips per calendar month of the start.
WITH ${trips}
SELECT started_month, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY started_month ORDER BY started_month
