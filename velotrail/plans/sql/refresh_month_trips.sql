-- Stored trips of batch 202506 after its refresh: the clean trips of that batch.
WITH ${trips}
SELECT source_month, ride_id, rideable_type, started_at, ended_at,
    start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng,
    member_casual, duration_seconds, started_date, started_month
FROM trips WHERE source_month = '202506'
