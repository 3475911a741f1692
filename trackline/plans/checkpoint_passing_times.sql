-- Per track and route checkpoint: time and distance of the nearest sample, ties to the earliest time.
WITH typed AS (
    SELECT
        regexp_replace(file_name, '\.csv$', '') AS stage_id,
        line_no,
        CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
        CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
        CASE WHEN altitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(altitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(altitude AS DOUBLE) END AS altitude,
        CASE WHEN slope IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(slope, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(slope, '\.0$', '') AS BIGINT) END AS slope,
        CASE WHEN dvdone IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(dvdone, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(dvdone, '\.0$', '') AS BIGINT) END AS dvdone,
        CASE WHEN dvrest IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(dvrest, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(dvrest, '\.0$', '') AS BIGINT) END AS dvrest,
        CASE WHEN kmdone IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(kmdone, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(kmdone AS DOUBLE) END AS kmdone,
        CASE WHEN kmto IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(kmto, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(kmto AS DOUBLE) END AS kmto,
        CASE WHEN cpnumero IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(cpnumero, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(cpnumero AS DOUBLE) END AS cpnumero,
        CASE WHEN cptype IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE cptype END AS cptype,
        CASE WHEN sumcategory IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE sumcategory END AS sumcategory
    FROM stage_routes
)
, points AS (
SELECT
    stage_id,
    row_number() OVER (PARTITION BY stage_id ORDER BY line_no) - 1 AS index,
    latitude,
    longitude,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90
         THEN {'lon': longitude, 'lat': latitude} END AS point,
    altitude, slope, dvdone, dvrest, kmdone, kmto, cpnumero, cptype, sumcategory
FROM typed
),
marks AS (
    SELECT stage_id, cpnumero, cptype, sumcategory, point AS cp
    FROM (SELECT *, row_number() OVER (PARTITION BY stage_id, cpnumero ORDER BY index) AS rn FROM points WHERE cpnumero IS NOT NULL)
    WHERE rn = 1
),
samples AS (
    SELECT rider_slug,
        CASE WHEN length(CAST(stage_id AS VARCHAR)) >= 2 THEN CAST(stage_id AS VARCHAR) ELSE lpad(CAST(stage_id AS VARCHAR), 2, '0') END AS stage_id,
        CASE WHEN isnan(time) THEN NULL ELSE time END AS time, latitude AS lat, longitude AS lon
    FROM race
    WHERE latitude BETWEEN -180 AND 180 AND longitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND abs(latitude) <= 90 AND rider_slug IS NOT NULL AND stage_id IS NOT NULL
),
terms AS (
    SELECT s.rider_slug, s.stage_id, s.time, m.cpnumero, m.cptype, m.sumcategory,
        sin(radians(m.cp.lat - s.lat) / 2) * sin(radians(m.cp.lat - s.lat) / 2)
          + cos(radians(s.lat)) * cos(radians(m.cp.lat)) * (sin(radians(m.cp.lon - s.lon) / 2) * sin(radians(m.cp.lon - s.lon) / 2)) AS a_raw
    FROM samples s JOIN marks m ON m.stage_id = s.stage_id
    WHERE m.cp IS NOT NULL AND s.time IS NOT NULL
),
dist AS (
    SELECT *, 1.2742e7 * atan2(sqrt(CASE WHEN a_raw > 1 THEN 1e0 ELSE a_raw END), sqrt(1 - CASE WHEN a_raw > 1 THEN 1e0 ELSE a_raw END)) AS d
    FROM terms
)
SELECT rider_slug, stage_id, cpnumero, cptype, sumcategory, time AS pass_time, d AS pass_distance
FROM (SELECT *, row_number() OVER (PARTITION BY rider_slug, stage_id, cpnumero ORDER BY d, time) AS rn FROM dist)
WHERE rn = 1
