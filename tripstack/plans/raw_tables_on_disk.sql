-- The four raw tables on disk after writing 20250905: every trip row, keys then context columns.
WITH tables(table_name, columns) AS (
    VALUES
        ('raw_dispatch_base', ['trip_id', 'processed_date', 'hvfhs_license_num', 'dispatching_base_num', 'originating_base_num']),
        ('raw_trip_time_location', ['trip_id', 'processed_date', 'request_datetime', 'on_scene_datetime', 'pickup_datetime', 'dropoff_datetime', 'PULocationID', 'DOLocationID', 'trip_miles', 'trip_time']),
        ('raw_fare_payment', ['trip_id', 'processed_date', 'base_passenger_fare', 'tolls', 'bcf', 'sales_tax', 'congestion_surcharge', 'airport_fee', 'tips', 'driver_pay', 'cbd_congestion_fee']),
        ('raw_request_flags', ['trip_id', 'processed_date', 'shared_request_flag', 'shared_match_flag', 'access_a_ride_flag', 'wav_request_flag', 'wav_match_flag'])
)
SELECT table_name, '20250905' AS processed_date, (SELECT CAST(count(*) AS BIGINT) FROM trip_records) AS n_rows, columns
FROM tables
