-- Landing rows per batch with a grand-total row.
SELECT source_month, CAST(count(*) AS BIGINT) AS raw_rows FROM trips_raw GROUP BY ROLLUP (source_month)
