-- Rider types in the clean trips other than member and casual.
WITH ${trips}
SELECT member_casual, CAST(count(*) AS BIGINT) AS rows
FROM trips WHERE member_casual IS NOT NULL AND member_casual NOT IN ('member', 'casual')
GROUP BY member_casual
