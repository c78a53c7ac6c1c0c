-- Every trip's wait (request to pickup) and ride (pickup to dropoff) beside dispatch, distance and pay.
SELECT hvfhs_license_num, dispatching_base_num, originating_base_num,
       request_datetime, pickup_datetime, dropoff_datetime,
       pickup_datetime - request_datetime AS time_to_pickup,
       dropoff_datetime - pickup_datetime AS time_to_arrival,
       trip_miles, trip_time, driver_pay
FROM trip_records
