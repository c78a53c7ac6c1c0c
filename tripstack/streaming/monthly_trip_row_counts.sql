-- Rows per file month of trip_records, repeated and late rows included.
SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, CAST(count(*) AS BIGINT) AS n_rows
FROM trip_records
GROUP BY 1
