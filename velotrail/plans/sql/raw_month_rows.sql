-- Landing rows of batch 202506.
SELECT '202506' AS source_month, CAST(count(*) AS BIGINT) AS raw_rows FROM trips_raw WHERE source_month = '202506'
