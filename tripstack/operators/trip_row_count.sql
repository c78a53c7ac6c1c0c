-- Number of rows of trip_records.
SELECT CAST(count(*) AS BIGINT) AS n_rows FROM trip_records
