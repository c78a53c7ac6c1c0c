-- Per monthly file: rows whose trip_time differs from dropoff - pickup by more than one second,
-- rows reporting a zero trip_time, and the largest difference in seconds.
WITH g AS (
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month,
           trip_time,
           abs(CAST(trip_time AS DOUBLE) - date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6) AS gap
    FROM trip_records
)
SELECT source_month,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE gap > 1.0) AS BIGINT) AS n_mismatch,
       CAST(count(*) FILTER (WHERE trip_time = 0) AS BIGINT) AS n_zero_trip_time,
       max(gap) AS max_abs_diff_seconds
FROM g
GROUP BY 1
