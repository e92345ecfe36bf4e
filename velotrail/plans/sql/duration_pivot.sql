-- Daily mean minutes per rider type inside the analysis window; absent types are NULL.
WITH ${trips}
SELECT started_date,
    CAST(sum(duration_seconds) FILTER (WHERE member_casual = 'casual') AS DOUBLE) / count(duration_seconds) FILTER (WHERE member_casual = 'casual') / 60 AS casual,
    CAST(sum(duration_seconds) FILTER (WHERE member_casual = 'member') AS DOUBLE) / count(duration_seconds) FILTER (WHERE member_casual = 'member') / 60 AS member,
    CAST(sum(duration_seconds) FILTER (WHERE member_casual IS NULL) AS DOUBLE) / count(duration_seconds) FILTER (WHERE member_casual IS NULL) / 60 AS unknown
FROM trips
WHERE started_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
GROUP BY started_date
