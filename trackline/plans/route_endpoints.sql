-- First and last vertex point of every route (the last even when its point is NULL).
WITH lines AS (
    SELECT
        regexp_replace(file_name, '\.csv$', '') AS stage_id,
        line_no,
        CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS lat,
        CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS lon
    FROM stage_routes
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY stage_id ORDER BY line_no) AS first_rank,
        row_number() OVER (PARTITION BY stage_id ORDER BY line_no DESC) AS last_rank,
        CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) <= 90 THEN {'lon': lon, 'lat': lat} END AS point
    FROM lines
)
SELECT
    stage_id,
    max(CASE WHEN first_rank = 1 THEN point END) AS start_point,
    max(CASE WHEN last_rank = 1 THEN point END) AS end_point
FROM ranked
GROUP BY stage_id
