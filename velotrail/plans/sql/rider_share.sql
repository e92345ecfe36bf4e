-- Daily share of trips per rider type inside the analysis window.
WITH ${trips},
per_day AS (
    SELECT
        started_date,
        CAST(count(*) FILTER (WHERE member_casual = 'casual') AS BIGINT) AS casual,
        CAST(count(*) FILTER (WHERE member_casual = 'member') AS BIGINT) AS member,
        CAST(count(*) FILTER (WHERE member_casual IS NULL) AS BIGINT) AS unknown
    FROM trips
    WHERE started_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
    GROUP BY started_date
)
SELECT started_date,
    casual / (casual + member + unknown) AS casual,
    member / (casual + member + unknown) AS member,
    unknown / (casual + member + unknown) AS unknown
FROM per_day
