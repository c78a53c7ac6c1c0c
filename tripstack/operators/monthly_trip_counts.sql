-- Rows per monthly file, and rows whose pickup falls outside the file's month.
SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, source_file,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE strftime(pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1)) AS BIGINT) AS n_late
FROM trip_records
GROUP BY source_file
