-- Rows per (file month, pickup month) pair where the two differ.
SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS n_rows
FROM trip_records
WHERE regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) <> strftime(pickup_datetime, '%Y-%m')
GROUP BY 1, 2
