-- Bad values of the riders export against its contract (bib, height: integer text, optionally
-- ending '.0'; weight: a decimal number with a point). The export has every contract column
-- and no other, so only value problems can appear.
WITH cells AS (
    SELECT 'bib' AS column_name, bib AS v, '[+-]?[0-9]+(\.0)?' AS rule FROM riders
    UNION ALL SELECT 'height', height, '[+-]?[0-9]+(\.0)?' FROM riders
    UNION ALL SELECT 'weight', weight, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' FROM riders
),
bad AS (
    SELECT column_name, count(*) AS rows
    FROM cells
    WHERE v IS NOT NULL
      AND v NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>')
      AND NOT regexp_full_match(v, rule)
    GROUP BY column_name
)
SELECT column_name, 'bad_value' AS problem, rows FROM bad WHERE rows > 0
