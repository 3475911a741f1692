-- The unique and not-null tests on the riders' bib, typed from text ('2.0' is 2).
WITH typed AS (
    SELECT CASE WHEN bib IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
                WHEN regexp_full_match(bib, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(bib, '\.0$', '') AS BIGINT) END AS bib
    FROM riders
),
results AS (
    SELECT 'unique' AS test_name, (SELECT count(*) FROM (SELECT bib FROM typed WHERE bib IS NOT NULL GROUP BY bib HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'not_null', (SELECT count(*) FROM typed WHERE bib IS NULL)
)
SELECT test_name, 'bib' AS column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results
