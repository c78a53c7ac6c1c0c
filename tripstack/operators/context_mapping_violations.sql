-- Per column mapping: listed names not in the trip schema, names listed twice, trip columns never listed.
WITH trip_columns(column_name) AS (
    VALUES
        ('hvfhs_license_num'),
        ('dispatching_base_num'),
        ('originating_base_num'),
        ('request_datetime'),
        ('on_scene_datetime'),
        ('pickup_datetime'),
        ('dropoff_datetime'),
        ('PULocationID'),
        ('DOLocationID'),
        ('trip_miles'),
        ('trip_time'),
        ('base_passenger_fare'),
        ('tolls'),
        ('bcf'),
        ('sales_tax'),
        ('congestion_surcharge'),
        ('airport_fee'),
        ('tips'),
        ('driver_pay'),
        ('shared_request_flag'),
        ('shared_match_flag'),
        ('access_a_ride_flag'),
        ('wav_request_flag'),
        ('wav_match_flag'),
        ('cbd_congestion_fee')
),
m AS (SELECT DISTINCT mapping_id, context_name, column_name, position FROM context_columns),
mappings AS (SELECT DISTINCT mapping_id FROM m)
SELECT DISTINCT mapping_id, column_name, 'missing' AS problem
FROM m WHERE column_name NOT IN (SELECT column_name FROM trip_columns)
UNION ALL
SELECT mapping_id, column_name, 'duplicate' AS problem
FROM m GROUP BY mapping_id, column_name HAVING count(*) > 1
UNION ALL
SELECT g.mapping_id, t.column_name, 'unassigned' AS problem
FROM mappings g CROSS JOIN trip_columns t
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.mapping_id = g.mapping_id AND m.column_name = t.column_name)
