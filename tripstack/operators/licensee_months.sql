-- Per licensee and month of pickup: trips, hours, money, pay per hour, and special requests met.
WITH t AS (
    SELECT *, CASE WHEN isnan(driver_pay) THEN NULL ELSE driver_pay END AS pay FROM trip_records
)
SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n_trips,
       sum(coalesce(trip_time, 0) / 3600) AS trip_hours,
       sum(list_sum(list_transform(
           [base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, cbd_congestion_fee],
           lambda x: CASE WHEN x IS NULL OR isnan(x) THEN 0 ELSE x END))) AS rider_total,
       sum(coalesce(pay, 0)) AS driver_pay_total,
       sum(pay) FILTER (trip_time IS NOT NULL)
           / nullif(sum(trip_time / 3600) FILTER (pay IS NOT NULL), 0) AS driver_pay_per_hour,
       count(*) FILTER (wav_request_flag = 'Y') AS wav_requests,
       count(*) FILTER (wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS wav_matched,
       count(*) FILTER (shared_request_flag = 'Y') AS shared_requests,
       count(*) FILTER (shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS shared_matched
FROM t GROUP BY 1, 2
