-- What a full raw-layer build for 20250905 writes: every trip row in each of the four tables.
WITH tables(table_name, n_columns) AS (
    VALUES
        ('raw_dispatch_base', 5),
        ('raw_trip_time_location', 10),
        ('raw_fare_payment', 11),
        ('raw_request_flags', 7)
)
SELECT table_name, '20250905' AS processed_date, (SELECT CAST(count(*) AS BIGINT) FROM trip_records) AS n_rows,
       CAST(n_columns AS INTEGER) AS n_columns
FROM tables
