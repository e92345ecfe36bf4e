-- Departures, arrivals and the vehicles needed at midnight, per station and day.
WITH ${trips},
movements AS (
    SELECT start_station_name AS station_name, started_at AS moment, 1 AS departed, 0 AS arrived FROM trips
    UNION ALL
    SELECT end_station_name, ended_at, 0, 1 FROM trips
),
stock AS (
    SELECT *, CAST(moment AS DATE) AS movement_date,
        sum(departed - arrived) OVER (PARTITION BY station_name, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS short
    FROM movements
    WHERE station_name IS NOT NULL
)
SELECT station_name, movement_date, CAST(sum(departed) AS BIGINT) AS departures, CAST(sum(arrived) AS BIGINT) AS arrivals,
    CAST(greatest(max(short), 0) AS BIGINT) AS vehicles_needed
FROM stock
GROUP BY station_name, movement_date
