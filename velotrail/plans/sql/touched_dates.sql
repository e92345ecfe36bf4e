-- Distinct start dates of batch 202506's trips.
WITH ${trips}
SELECT DISTINCT started_date FROM trips WHERE source_month = '202506'
