-- Every telemetry sample with the haversine terms measured from its stage's first route line.
WITH starts AS (
    SELECT regexp_replace(file_name, '\.csv$', '') AS stage_key,
        first(CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
                     WHEN regexp_full_match(latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END ORDER BY line_no) AS start_latitude,
        first(CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
                     WHEN regexp_full_match(longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END ORDER BY line_no) AS start_longitude
    FROM stage_routes
    GROUP BY 1
),
joined AS (
    SELECT r.rider_slug, r.stage_id, r.time, r.latitude, r.longitude, s.start_latitude, s.start_longitude,
        6371000e0 AS R,
        radians(r.latitude) AS phi1,
        radians(s.start_latitude) AS phi2,
        radians(s.start_latitude - r.latitude) AS deltaphi,
        radians(s.start_longitude - r.longitude) AS deltalambda
    FROM race r
    JOIN starts s ON s.stage_key = lpad(CAST(r.stage_id AS VARCHAR), 2, '0')
    WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL
      AND s.start_latitude IS NOT NULL AND s.start_longitude IS NOT NULL
),
a_terms AS (
    SELECT *, sin(deltaphi / 2) * sin(deltaphi / 2) + cos(phi1) * cos(phi2) * (sin(deltalambda / 2) * sin(deltalambda / 2)) AS a_raw
    FROM joined
),
capped AS (SELECT * EXCLUDE (a_raw), CASE WHEN a_raw > 1 THEN 1e0 ELSE a_raw END AS a FROM a_terms)
SELECT *, 2 * atan2(sqrt(a), sqrt(1 - a)) AS c, R * (2 * atan2(sqrt(a), sqrt(1 - a))) AS d
FROM capped
