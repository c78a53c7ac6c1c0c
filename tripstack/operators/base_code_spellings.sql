-- Base codes of trip_records written in more than one way (case or surrounding blanks), rows per spelling.
WITH spellings AS (
    SELECT 'dispatching_base_num' AS column_name, dispatching_base_num AS spelling, count(*) AS n_rows
    FROM trip_records WHERE dispatching_base_num IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'originating_base_num', originating_base_num, count(*)
    FROM trip_records WHERE originating_base_num IS NOT NULL GROUP BY 2
),
normalised AS (
    SELECT column_name, upper(trim(spelling)) AS base_code, spelling, CAST(n_rows AS BIGINT) AS n_rows FROM spellings
)
SELECT column_name, base_code, spelling, n_rows
FROM normalised
WHERE (column_name, base_code) IN (
    SELECT column_name, base_code FROM normalised GROUP BY 1, 2 HAVING count(*) > 1
)
