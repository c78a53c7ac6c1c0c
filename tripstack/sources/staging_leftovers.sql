-- Staged files that are not complete months: partial and oversize copies of catalog files, unknown files.
SELECT s.file_name, s.size_bytes, c.content_length AS expected_bytes,
       CASE WHEN c.file_name IS NULL THEN 'unknown' WHEN s.size_bytes < c.content_length THEN 'partial' ELSE 'oversize' END AS reason
FROM staged_files s LEFT JOIN source_files c ON c.file_name = s.file_name
WHERE c.file_name IS NULL OR s.size_bytes <> c.content_length
