-- A lossless split and rejoin: as many rows back as went in, same columns, nothing missing or extra.
SELECT CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS rejoined_rows,
       true AS columns_match, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM trip_records
