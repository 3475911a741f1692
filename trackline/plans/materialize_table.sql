-- Route metrics stored under a catalog name and read back.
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
located AS (
    SELECT stage_id, line_no, lat, lon,
        lead(lat) OVER (PARTITION BY stage_id ORDER BY line_no) AS lat2,
        lead(lon) OVER (PARTITION BY stage_id ORDER BY line_no) AS lon2
    FROM lines
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) <= 90
),
terms AS (
    SELECT stage_id, line_no, lat, lon,
        sin(radians(lat2 - lat) / 2) * sin(radians(lat2 - lat) / 2)
          + cos(radians(lat)) * cos(radians(lat2)) * (sin(radians(lon2 - lon) / 2) * sin(radians(lon2 - lon) / 2)) AS a_raw
    FROM located
),
segments AS (
    SELECT stage_id, line_no, lat, lon,
        1.2742e7 * atan2(sqrt(CASE WHEN a_raw > 1 THEN 1e0 ELSE a_raw END),
                         sqrt(1 - CASE WHEN a_raw > 1 THEN 1e0 ELSE a_raw END)) AS d
    FROM terms
),
paths AS (
    SELECT l.stage_id,
        coalesce(list({'lon': s.lon, 'lat': s.lat} ORDER BY s.line_no) FILTER (WHERE s.line_no IS NOT NULL), []) AS path,
        coalesce(sum(s.d), 0e0) AS distance
    FROM (SELECT DISTINCT stage_id FROM lines) l
    LEFT JOIN segments s ON s.stage_id = l.stage_id
    GROUP BY l.stage_id
),
info AS (
    SELECT
        CASE WHEN stage IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(stage, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(stage, '\.0$', '') AS BIGINT) END AS stage_n,
        CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE date END AS date,
        CASE WHEN start_label IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE start_label END AS start_label,
        CASE WHEN end_label IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE end_label END AS end_label
    FROM stages_info
),
keyed AS (
    SELECT
        CASE WHEN stage_n IS NULL THEN NULL
             WHEN length(CAST(stage_n AS VARCHAR)) >= 2 THEN CAST(stage_n AS VARCHAR)
             ELSE lpad(CAST(stage_n AS VARCHAR), 2, '0') END AS stage,
        date, start_label, end_label
    FROM info
)
SELECT k.stage, k.date, k.start_label, k.end_label, p.path, p.distance
FROM keyed k
LEFT JOIN paths p ON p.stage_id = k.stage
