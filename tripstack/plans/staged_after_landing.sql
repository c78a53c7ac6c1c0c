-- The staging table after landing 2024-06 to 2025-06: readable months of the range, plus complete staged files.
WITH landed AS (
    SELECT s.file_name FROM staged_files s JOIN source_files c ON c.file_name = s.file_name
    WHERE s.size_bytes = c.content_length
),
readable AS (SELECT file_name FROM source_files WHERE bytes_readable = content_length)
SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, "hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay", "shared_request_flag", "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag", "cbd_congestion_fee"
FROM trip_records
WHERE source_file IN (SELECT file_name FROM landed)
   OR (source_file IN (SELECT file_name FROM readable) AND regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) BETWEEN '2024-06' AND '2025-06')
