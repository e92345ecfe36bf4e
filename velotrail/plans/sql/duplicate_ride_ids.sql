-- Every non-NULL ride id that occurs in more than one clean trip.
WITH ${trips}
SELECT ride_id, CAST(count(*) AS BIGINT) AS rows
FROM trips WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1
