-- Outcome per month of one landing run over 2024-06 to 2025-06 starting from the staged files.
WITH months AS (
    SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS source_month,
           'fhvhv_tripdata_' || printf('%04d-%02d', m // 12, m % 12 + 1) || '.parquet' AS file_name
    FROM generate_series(2024 * 12 + 5, 2025 * 12 + 5) AS g(m)
),
counts AS (SELECT source_file, CAST(count(*) AS BIGINT) AS n FROM trip_records GROUP BY source_file),
plan AS (
    SELECT m.source_month, m.file_name, c.content_length, c.bytes_readable,
           coalesce(s.size_bytes = c.content_length, false) AS landed
    FROM months m
    LEFT JOIN source_files c ON c.file_name = m.file_name
    LEFT JOIN staged_files s ON s.file_name = m.file_name
)
SELECT p.source_month,
       CASE WHEN p.landed THEN 'skipped' WHEN p.bytes_readable = p.content_length THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN NOT p.landed AND p.bytes_readable = p.content_length THEN n.n END AS n_rows,
       CASE
           WHEN p.landed THEN NULL
           WHEN p.content_length IS NULL THEN p.file_name || ' is not published at the source'
           WHEN p.bytes_readable <> p.content_length
               THEN p.file_name || ' is cut short: ' || p.bytes_readable || ' of ' || p.content_length || ' bytes readable'
       END AS error
FROM plan p LEFT JOIN counts n ON n.source_file = p.file_name
