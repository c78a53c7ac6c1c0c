-- Null counts and shares of the 25 trip columns per monthly file (month from the file name).
WITH counts AS (
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'hvfhs_license_num' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "hvfhs_license_num" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'dispatching_base_num' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'originating_base_num' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "originating_base_num" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'request_datetime' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "request_datetime" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'on_scene_datetime' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "on_scene_datetime" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'pickup_datetime' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "pickup_datetime" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'dropoff_datetime' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "dropoff_datetime" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'PULocationID' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "PULocationID" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'DOLocationID' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "DOLocationID" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'trip_miles' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("trip_miles" IS NULL OR isnan("trip_miles"))) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'trip_time' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "trip_time" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'base_passenger_fare' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("base_passenger_fare" IS NULL OR isnan("base_passenger_fare"))) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'tolls' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("tolls" IS NULL OR isnan("tolls"))) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'bcf' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("bcf" IS NULL OR isnan("bcf"))) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'sales_tax' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("sales_tax" IS NULL OR isnan("sales_tax"))) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'congestion_surcharge' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("congestion_surcharge" IS NULL OR isnan("congestion_surcharge"))) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'airport_fee' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("airport_fee" IS NULL OR isnan("airport_fee"))) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'tips' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("tips" IS NULL OR isnan("tips"))) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'driver_pay' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("driver_pay" IS NULL OR isnan("driver_pay"))) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'shared_request_flag' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "shared_request_flag" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'shared_match_flag' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "shared_match_flag" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'access_a_ride_flag' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "access_a_ride_flag" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'wav_request_flag' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "wav_request_flag" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'wav_match_flag' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "wav_match_flag" IS NULL) AS null_count FROM trip_records GROUP BY 1 UNION ALL
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, 'cbd_congestion_fee' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ("cbd_congestion_fee" IS NULL OR isnan("cbd_congestion_fee"))) AS null_count FROM trip_records GROUP BY 1
)
SELECT source_month, column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(null_count AS BIGINT) AS null_count,
       round_even(100.0 * null_count / n_rows, 2) AS null_pct, null_count = n_rows AS all_null
FROM counts
