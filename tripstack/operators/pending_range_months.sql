-- Months 2024-06 to 2025-06 not landed in staging, with whether the source lists and can deliver each.
WITH months AS (
    SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS source_month,
           'fhvhv_tripdata_' || printf('%04d-%02d', m // 12, m % 12 + 1) || '.parquet' AS file_name
    FROM generate_series(2024 * 12 + 5, 2025 * 12 + 5) AS g(m)
)
SELECT m.source_month, m.file_name,
       c.file_name IS NOT NULL AS at_source,
       coalesce(c.bytes_readable = c.content_length, false) AS readable
FROM months m
LEFT JOIN source_files c ON c.file_name = m.file_name
LEFT JOIN staged_files s ON s.file_name = m.file_name
WHERE NOT coalesce(s.size_bytes = c.content_length, false)
