-- Per track (rider_slug, stage_id; NULL keys grouped like values): time and distance of the
-- samples nearest the route's first and last vertex, ties to the earliest time.
WITH samples AS (
    SELECT
        rider_slug,
        CASE WHEN stage_id IS NULL THEN NULL
             WHEN length(CAST(stage_id AS VARCHAR)) >= 2 THEN CAST(stage_id AS VARCHAR)
             ELSE lpad(CAST(stage_id AS VARCHAR), 2, '0') END AS stage_id,
        CASE WHEN isnan(time) THEN NULL ELSE time END AS time,
        latitude AS lat,
        longitude AS lon,
        abs(latitude) <= 90 AS has_point
    FROM race
    WHERE latitude BETWEEN -180 AND 180 AND longitude BETWEEN -90 AND 90
      AND NOT isnan(latitude) AND NOT isnan(longitude)
),
lines AS (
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
        row_number() OVER (PARTITION BY stage_id ORDER BY line_no DESC) AS last_rank
    FROM lines
),
ends AS (
    SELECT stage_id,
        max(CASE WHEN first_rank = 1 THEN lat END) AS s_lat,
        max(CASE WHEN first_rank = 1 THEN lon END) AS s_lon,
        max(CASE WHEN last_rank = 1 THEN lat END) AS e_lat,
        max(CASE WHEN last_rank = 1 THEN lon END) AS e_lon
    FROM ranked
    GROUP BY stage_id
),
valid_ends AS (
    SELECT stage_id,
        CASE WHEN s_lat IS NOT NULL AND s_lon IS NOT NULL AND abs(s_lat) <= 90 THEN s_lat END AS s_lat,
        CASE WHEN s_lat IS NOT NULL AND s_lon IS NOT NULL AND abs(s_lat) <= 90 THEN s_lon END AS s_lon,
        CASE WHEN e_lat IS NOT NULL AND e_lon IS NOT NULL AND abs(e_lat) <= 90 THEN e_lat END AS e_lat,
        CASE WHEN e_lat IS NOT NULL AND e_lon IS NOT NULL AND abs(e_lat) <= 90 THEN e_lon END AS e_lon
    FROM ends
),
terms AS (
    SELECT s.rider_slug, s.stage_id, s.time,
        CASE WHEN s.has_point THEN
            sin(radians(e.s_lat - s.lat) / 2) * sin(radians(e.s_lat - s.lat) / 2)
              + cos(radians(s.lat)) * cos(radians(e.s_lat)) * (sin(radians(e.s_lon - s.lon) / 2) * sin(radians(e.s_lon - s.lon) / 2))
        END AS sa,
        CASE WHEN s.has_point THEN
            sin(radians(e.e_lat - s.lat) / 2) * sin(radians(e.e_lat - s.lat) / 2)
              + cos(radians(s.lat)) * cos(radians(e.e_lat)) * (sin(radians(e.e_lon - s.lon) / 2) * sin(radians(e.e_lon - s.lon) / 2))
        END AS ea
    FROM samples s
    LEFT JOIN valid_ends e ON s.stage_id = e.stage_id
),
distances AS (
    SELECT rider_slug, stage_id, time,
        1.2742e7 * atan2(sqrt(CASE WHEN sa > 1 THEN 1e0 ELSE sa END), sqrt(1 - CASE WHEN sa > 1 THEN 1e0 ELSE sa END)) AS sd,
        1.2742e7 * atan2(sqrt(CASE WHEN ea > 1 THEN 1e0 ELSE ea END), sqrt(1 - CASE WHEN ea > 1 THEN 1e0 ELSE ea END)) AS ed
    FROM terms
),
start_gate AS (
    SELECT rider_slug, stage_id, time AS start_time, sd AS start_distance
    FROM (
        SELECT *, row_number() OVER (PARTITION BY rider_slug, stage_id ORDER BY sd, time) AS rn
        FROM distances WHERE sd IS NOT NULL AND time IS NOT NULL
    ) WHERE rn = 1
),
end_gate AS (
    SELECT rider_slug, stage_id, time AS end_time, ed AS end_distance
    FROM (
        SELECT *, row_number() OVER (PARTITION BY rider_slug, stage_id ORDER BY ed, time) AS rn
        FROM distances WHERE ed IS NOT NULL AND time IS NOT NULL
    ) WHERE rn = 1
),
tracks AS (
    SELECT DISTINCT rider_slug, stage_id FROM samples
)
SELECT t.rider_slug, t.stage_id, s.start_time, e.end_time, s.start_distance, e.end_distance
FROM tracks t
LEFT JOIN start_gate s ON t.rider_slug IS NOT DISTINCT FROM s.rider_slug AND t.stage_id IS NOT DISTINCT FROM s.stage_id
LEFT JOIN end_gate e ON t.rider_slug IS NOT DISTINCT FROM e.rider_slug AND t.stage_id IS NOT DISTINCT FROM e.stage_id
