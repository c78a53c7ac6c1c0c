-- One row per (run, month) of every valid request, months ascending; one null row per invalid request.
WITH r AS (SELECT DISTINCT * FROM ingest_requests),
c AS (
    SELECT run_id, start_month, end_month,
           regexp_full_match(coalesce(start_month, ''), '[0-9]{4}-(0?[1-9]|1[0-2])') AS s_ok,
           regexp_full_match(coalesce(end_month, ''), '[0-9]{4}-(0?[1-9]|1[0-2])') AS e_ok
    FROM r
),
o AS (
    SELECT *,
           CASE WHEN s_ok THEN (CAST(split_part(start_month, '-', 1) AS INTEGER) * 12 + CAST(split_part(start_month, '-', 2) AS INTEGER) - 1) END AS s_ord,
           CASE WHEN e_ok THEN (CAST(split_part(end_month, '-', 1) AS INTEGER) * 12 + CAST(split_part(end_month, '-', 2) AS INTEGER) - 1) END AS e_ord
    FROM c
),
v AS (
    SELECT *,
           CASE WHEN NOT s_ok THEN 'bad_start' WHEN NOT e_ok THEN 'bad_end' WHEN s_ord > e_ord THEN 'reversed' END AS problem
    FROM o
)
SELECT run_id, printf('%04d-%02d', m // 12, m % 12 + 1) AS source_month, CAST(m - s_ord AS INTEGER) AS month_index, true AS is_valid
FROM v, generate_series(s_ord, e_ord) AS g(m)
WHERE problem IS NULL
UNION ALL
SELECT run_id, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), false
FROM v WHERE problem IS NOT NULL
