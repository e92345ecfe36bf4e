-- For each valid backfill request, the months of its range with no delivered archive.
WITH valid AS (
    SELECT request_id, start_month, end_month
    FROM backfill_requests
    WHERE regexp_full_match(start_month, '[0-9]{4}(0[1-9]|1[0-2])')
      AND regexp_full_match(end_month, '[0-9]{4}(0[1-9]|1[0-2])')
      AND start_month <= end_month
),
months AS (
    SELECT request_id, strftime(m, '%Y%m') AS source_month
    FROM valid,
        unnest(generate_series(CAST(strptime(start_month, '%Y%m') AS DATE),
                               CAST(strptime(end_month, '%Y%m') AS DATE), INTERVAL 1 MONTH)) AS t(m)
),
delivered AS (
    SELECT DISTINCT substr(archive_name, 1, 6) AS source_month FROM trip_files
)
SELECT request_id, source_month FROM months
WHERE source_month NOT IN (SELECT source_month FROM delivered)
