-- Trip rows of the monthly files 2024-07 to 2025-03, tagged with each file's month.
SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, "hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay", "shared_request_flag", "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag", "cbd_congestion_fee"
FROM trip_records
WHERE regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) BETWEEN '2024-07' AND '2025-03'
