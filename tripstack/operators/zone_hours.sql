-- Per taxi zone and clock hour: pickups, dropoffs and the median wait of those picked up, in seconds.
WITH p AS (
    SELECT PULocationID AS zone_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n,
           median(date_diff('microsecond', request_datetime, pickup_datetime) / 1e6) AS wait
    FROM trip_records GROUP BY 1, 2
), d AS (
    SELECT DOLocationID AS zone_id, date_trunc('hour', dropoff_datetime) AS hour_start, count(*) AS n
    FROM trip_records GROUP BY 1, 2
)
SELECT zone_id, hour_start, coalesce(p.n, 0) AS n_pickups, coalesce(d.n, 0) AS n_dropoffs, p.wait AS median_wait_seconds
FROM p FULL JOIN d USING (zone_id, hour_start)
