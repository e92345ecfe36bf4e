-- Landing rows the cleaning drops, with the first rule each breaks.
WITH typed AS (
    SELECT
        *,
        CAST(nullif(started_at, '') AS TIMESTAMP) AS s,
        CAST(nullif(ended_at, '') AS TIMESTAMP) AS e
    FROM trips_raw
),
reasoned AS (
    SELECT
        *,
        CASE
            WHEN s IS NULL THEN 'no_start'
            WHEN e IS NULL THEN 'no_end'
            WHEN e <= s THEN 'not_after_start'
            WHEN epoch_us(e) - epoch_us(s) < 60000000 THEN 'under_1_minute'
            WHEN epoch_us(e) - epoch_us(s) > 86400000000 THEN 'over_24_hours'
        END AS reason
    FROM typed
)
SELECT source_month, ride_id, rideable_type, started_at, ended_at,
    start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng, member_casual, reason
FROM reasoned
WHERE reason IS NOT NULL
