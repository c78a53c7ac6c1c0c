-- Each logged month-range request checked and its two ends normalised to yyyy-MM.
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
SELECT run_id,
       CASE WHEN s_ok THEN printf('%04d-%02d', s_ord // 12, s_ord % 12 + 1) END AS start_norm,
       CASE WHEN e_ok THEN printf('%04d-%02d', e_ord // 12, e_ord % 12 + 1) END AS end_norm,
       CASE WHEN problem IS NULL THEN CAST(e_ord - s_ord + 1 AS INTEGER) END AS n_months,
       problem
FROM v
