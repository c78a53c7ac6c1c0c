-- Per monthly file: rows, missing and negative waits, negative and zero-length rides.
SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE request_datetime IS NULL OR pickup_datetime IS NULL) AS BIGINT) AS null_wait,
       CAST(count(*) FILTER (WHERE pickup_datetime < request_datetime) AS BIGINT) AS negative_wait,
       CAST(count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS BIGINT) AS negative_ride,
       CAST(count(*) FILTER (WHERE dropoff_datetime = pickup_datetime) AS BIGINT) AS zero_ride
FROM trip_records
GROUP BY 1
