-- The raw layer after writing 20250905 (2024 files), 20250921 (all files), then 20250905 again (2025 files).
WITH tables(table_name) AS (
    VALUES
        ('raw_dispatch_base'),
        ('raw_trip_time_location'),
        ('raw_fare_payment'),
        ('raw_request_flags')
),
runs AS (
    SELECT '20250905' AS processed_date, CAST(count(*) AS BIGINT) AS n FROM trip_records WHERE regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) BETWEEN '2025-01' AND '2025-06'
    UNION ALL
    SELECT '20250921', CAST(count(*) AS BIGINT) FROM trip_records
)
SELECT t.table_name, r.processed_date, r.n AS n_rows, CAST(0 AS BIGINT) AS min_trip_id, r.n - 1 AS max_trip_id
FROM tables t CROSS JOIN runs r
