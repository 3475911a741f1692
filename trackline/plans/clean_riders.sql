-- Riders keyed by tracker id where there is one, else by the official slug.
WITH typed AS (
SELECT
    CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE name END AS name,
    CASE WHEN slug IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE slug END AS slug,
    CASE WHEN bib IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(bib, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(bib, '\.0$', '') AS BIGINT) END AS bib,
    CASE WHEN team IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE team END AS team,
    CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE country END AS country,
    CASE WHEN strava IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE strava END AS strava,
    CASE WHEN height IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(height, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(height, '\.0$', '') AS BIGINT) END AS height,
    CASE WHEN weight IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(weight, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(weight AS DOUBLE) END AS weight,
    CASE WHEN birthday IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE birthday END AS birthday
FROM riders
)
SELECT coalesce(strava, slug) AS slug, name, bib, team, country, strava, height, weight, birthday FROM typed
