-- Per column of trip_records: Spark type name, rows where the value is missing (null, or NaN in
-- a double column) and their share 0-100 rounded half-even to 2 decimals.
WITH counts AS (
    SELECT 'hvfhs_license_num' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE "hvfhs_license_num" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'dispatching_base_num' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'originating_base_num' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE "originating_base_num" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'request_datetime' AS column_name, 'timestamp_ntz' AS dtype, count(*) FILTER (WHERE "request_datetime" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'on_scene_datetime' AS column_name, 'timestamp_ntz' AS dtype, count(*) FILTER (WHERE "on_scene_datetime" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'pickup_datetime' AS column_name, 'timestamp_ntz' AS dtype, count(*) FILTER (WHERE "pickup_datetime" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'dropoff_datetime' AS column_name, 'timestamp_ntz' AS dtype, count(*) FILTER (WHERE "dropoff_datetime" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'PULocationID' AS column_name, 'int' AS dtype, count(*) FILTER (WHERE "PULocationID" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'DOLocationID' AS column_name, 'int' AS dtype, count(*) FILTER (WHERE "DOLocationID" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'trip_miles' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("trip_miles" IS NULL OR isnan("trip_miles"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'trip_time' AS column_name, 'bigint' AS dtype, count(*) FILTER (WHERE "trip_time" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'base_passenger_fare' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("base_passenger_fare" IS NULL OR isnan("base_passenger_fare"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'tolls' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("tolls" IS NULL OR isnan("tolls"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'bcf' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("bcf" IS NULL OR isnan("bcf"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'sales_tax' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("sales_tax" IS NULL OR isnan("sales_tax"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'congestion_surcharge' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("congestion_surcharge" IS NULL OR isnan("congestion_surcharge"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'airport_fee' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("airport_fee" IS NULL OR isnan("airport_fee"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'tips' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("tips" IS NULL OR isnan("tips"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'driver_pay' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("driver_pay" IS NULL OR isnan("driver_pay"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'shared_request_flag' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE "shared_request_flag" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'shared_match_flag' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE "shared_match_flag" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'access_a_ride_flag' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE "access_a_ride_flag" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'wav_request_flag' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE "wav_request_flag" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'wav_match_flag' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE "wav_match_flag" IS NULL) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'cbd_congestion_fee' AS column_name, 'double' AS dtype, count(*) FILTER (WHERE ("cbd_congestion_fee" IS NULL OR isnan("cbd_congestion_fee"))) AS null_count, count(*) AS n FROM trip_records UNION ALL
    SELECT 'source_file' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE "source_file" IS NULL) AS null_count, count(*) AS n FROM trip_records
)
SELECT column_name, dtype, CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN n = 0 THEN NULL ELSE round_even(100.0 * null_count / n, 2) END AS null_pct
FROM counts
