-- Telemetry rider keys matching no staged rider slug (tracker id, else official slug).
WITH slugs AS (
    SELECT DISTINCT coalesce(
        CASE WHEN strava IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE strava END,
        CASE WHEN slug IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE slug END) AS slug
    FROM riders
)
SELECT rider_slug, count(*) AS samples, count(DISTINCT stage_id) AS stages
FROM race
WHERE rider_slug IS NOT NULL AND rider_slug NOT IN (SELECT slug FROM slugs WHERE slug IS NOT NULL)
GROUP BY rider_slug
