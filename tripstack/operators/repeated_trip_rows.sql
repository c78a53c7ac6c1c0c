-- Distinct rows of trip_records that occur more than once, with their number of copies.
SELECT source_file, hvfhs_license_num, pickup_datetime, dropoff_datetime, "PULocationID", "DOLocationID", driver_pay,
       CAST(count(*) AS BIGINT) AS n_copies
FROM trip_records
GROUP BY "hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay", "shared_request_flag", "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag", "cbd_congestion_fee", "source_file"
HAVING count(*) > 1
