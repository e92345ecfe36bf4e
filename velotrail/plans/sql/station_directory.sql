-- One row per station with its spellings, ids, median position, visits and period of use.
WITH ${trips},
visits AS (
    SELECT start_station_name AS name, start_station_id AS id, start_lat AS lat, start_lng AS lng, started_at AS moment FROM trips
    UNION ALL
    SELECT end_station_name, end_station_id, end_lat, end_lng, ended_at FROM trips
),
keyed AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')) AS station FROM visits WHERE name IS NOT NULL
),
spelled AS (
    SELECT station, name, row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, name) AS place
    FROM keyed GROUP BY station, name
),
merged AS (
    SELECT station, list_sort(list(DISTINCT name)) AS spellings,
        coalesce(list_sort(list(DISTINCT id) FILTER (id IS NOT NULL)), []) AS station_ids, count(*) AS visits,
        list_sort(list(lat) FILTER (lat IS NOT NULL)) AS lats, list_sort(list(lng) FILTER (lng IS NOT NULL)) AS lngs,
        min(moment) AS first_seen, max(moment) AS last_seen
    FROM keyed GROUP BY station
)
SELECT s.name AS station_name, spellings, station_ids, visits,
    (lats[(len(lats) + 1) // 2] + lats[len(lats) // 2 + 1]) / 2 AS lat,
    (lngs[(len(lngs) + 1) // 2] + lngs[len(lngs) // 2 + 1]) / 2 AS lng,
    first_seen, last_seen
FROM merged JOIN spelled s USING (station)
WHERE s.place = 1
