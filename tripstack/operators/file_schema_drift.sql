-- Per monthly file, columns missing from, extra to, or retyped against the expected trip schema.
WITH expected(column_name, expected_type) AS (
    VALUES
        ('hvfhs_license_num', 'string'),
        ('dispatching_base_num', 'string'),
        ('originating_base_num', 'string'),
        ('request_datetime', 'timestamp_ntz'),
        ('on_scene_datetime', 'timestamp_ntz'),
        ('pickup_datetime', 'timestamp_ntz'),
        ('dropoff_datetime', 'timestamp_ntz'),
        ('PULocationID', 'int'),
        ('DOLocationID', 'int'),
        ('trip_miles', 'double'),
        ('trip_time', 'bigint'),
        ('base_passenger_fare', 'double'),
        ('tolls', 'double'),
        ('bcf', 'double'),
        ('sales_tax', 'double'),
        ('congestion_surcharge', 'double'),
        ('airport_fee', 'double'),
        ('tips', 'double'),
        ('driver_pay', 'double'),
        ('shared_request_flag', 'string'),
        ('shared_match_flag', 'string'),
        ('access_a_ride_flag', 'string'),
        ('wav_request_flag', 'string'),
        ('wav_match_flag', 'string'),
        ('cbd_congestion_fee', 'double')
),
stored AS (SELECT DISTINCT file_name, column_name, data_type AS stored_type FROM file_columns),
files AS (SELECT DISTINCT file_name FROM stored)
SELECT s.file_name, s.column_name,
       CASE WHEN e.expected_type IS NULL THEN 'extra' ELSE 'type' END AS problem,
       e.expected_type, s.stored_type
FROM stored s LEFT JOIN expected e USING (column_name)
WHERE e.expected_type IS NULL OR e.expected_type <> s.stored_type
UNION ALL
SELECT f.file_name, e.column_name, 'missing' AS problem, e.expected_type, CAST(NULL AS VARCHAR) AS stored_type
FROM files f CROSS JOIN expected e
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.file_name = f.file_name AND s.column_name = e.column_name)
