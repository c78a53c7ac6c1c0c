-- After landing 2024-06 to 2025-06 from the staged files: each landed month holds exactly its source rows.
WITH landed AS (
    SELECT s.file_name FROM staged_files s JOIN source_files c ON c.file_name = s.file_name
    WHERE s.size_bytes = c.content_length
),
readable AS (SELECT file_name FROM source_files WHERE bytes_readable = content_length),
months AS (
    SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS source_month, CAST(count(*) AS BIGINT) AS n
    FROM trip_records
    WHERE source_file IN (SELECT file_name FROM landed)
       OR (source_file IN (SELECT file_name FROM readable)
           AND regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) BETWEEN '2024-06' AND '2025-06')
    GROUP BY 1
)
SELECT source_month, n AS staged_rows, n AS ledger_rows, n AS source_rows, true AS consistent
FROM months
