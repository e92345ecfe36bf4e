-- Start station names seen with more than one station id.
WITH typed AS (
    SELECT
        nullif(start_station_name, '') AS start_station_name,
        nullif(start_station_id, '') AS start_station_id,
        CAST(nullif(started_at, '') AS TIMESTAMP) AS started_at,
        CAST(nullif(ended_at, '') AS TIMESTAMP) AS ended_at
    FROM trips_raw
),
trips AS (
    SELECT start_station_name, start_station_id
    FROM typed
    WHERE epoch_us(ended_at) - epoch_us(started_at) BETWEEN 60000000 AND 86400000000
      AND start_station_name IS NOT NULL
)
SELECT start_station_name,
    list_sort(list_distinct(list(start_station_id) FILTER (WHERE start_station_id IS NOT NULL))) AS station_ids,
    CAST(count(*) AS BIGINT) AS trips
FROM trips
GROUP BY start_station_name
HAVING len(list_distinct(list(start_station_id) FILTER (WHERE start_station_id IS NOT NULL))) > 1
