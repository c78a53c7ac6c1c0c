-- Rows and columns of the trips, a 50,000-row sample, the four raw tables and their rejoin.
WITH n AS (SELECT CAST(count(*) AS BIGINT) AS n FROM trip_records),
shapes(table_name, n_columns, sampled) AS (
    VALUES
        ('trip_records', 26, false),
        ('sample', 26, true),
        ('raw_dispatch_base', 5, false),
        ('raw_trip_time_location', 10, false),
        ('raw_fare_payment', 11, false),
        ('raw_request_flags', 7, false),
        ('rejoined', 27, false)
)
SELECT table_name, CASE WHEN sampled THEN least(n, 50000) ELSE n END AS n_rows, CAST(n_columns AS INTEGER) AS n_columns
FROM shapes, n
