-- Per monthly file, in month order, the first and last trip id it receives.
WITH files AS (
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, source_file, CAST(count(*) AS BIGINT) AS n_rows
    FROM trip_records GROUP BY source_file
)
SELECT source_month, n_rows,
       CAST(coalesce(sum(n_rows) OVER (ORDER BY source_month, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS first_trip_id,
       CAST(coalesce(sum(n_rows) OVER (ORDER BY source_month, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + n_rows - 1 AS BIGINT) AS last_trip_id
FROM files
