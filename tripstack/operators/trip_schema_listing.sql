-- Columns of trip_records in stored order with Spark type names and declared nullability.
SELECT CAST(row_number() OVER () AS INTEGER) AS position,
       column_name,
       CASE column_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'BIGINT' THEN 'bigint'
           WHEN 'DOUBLE' THEN 'double'
           ELSE lower(column_type)
       END AS data_type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE trip_records)
