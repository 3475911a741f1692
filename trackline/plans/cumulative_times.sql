-- Per rider: stages with a result, total measured time and mean speed.
WITH samples AS (
    SELECT
        rider_slug,
        CASE WHEN stage_id IS NULL THEN NULL
             WHEN length(CAST(stage_id AS VARCHAR)) >= 2 THEN CAST(stage_id AS VARCHAR)
             ELSE lpad(CAST(stage_id AS VARCHAR), 2, '0') END AS stage_id,
        CASE WHEN isnan(time) THEN NULL ELSE time END AS time,
        latitude AS lat,
        longitude AS lon,
        abs(latitude) <= 90 AS has_point,
        CASE WHEN isnan(heartrate) THEN NULL ELSE heartrate END AS heartrate,
        CASE WHEN isnan(watts) THEN NULL ELSE watts END AS watts,
        CASE WHEN isnan(cadence) THEN NULL ELSE cadence END AS cadence,
        CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
        CASE WHEN isnan(velocity_smooth) THEN NULL ELSE velocity_smooth END AS velocity_smooth,
        CASE WHEN isnan(moving) THEN NULL ELSE moving END AS moving,
        CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance,
        activity_id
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
),
gates AS (
    SELECT t.rider_slug, t.stage_id, s.start_time, e.end_time
    FROM tracks t
    JOIN start_gate s ON t.rider_slug = s.rider_slug AND t.stage_id = s.stage_id
    JOIN end_gate e ON t.rider_slug = e.rider_slug AND t.stage_id = e.stage_id
    WHERE s.start_time <= e.end_time
),
windows AS (
    SELECT s.rider_slug, s.stage_id, s.time, s.lat, s.lon, s.has_point, s.heartrate, g.start_time, g.end_time,
        s.watts, s.cadence, s.temp, s.velocity_smooth, s.moving, s.distance,
        s.time - g.start_time AS e
    FROM samples s
    JOIN gates g ON s.rider_slug = g.rider_slug AND s.stage_id = g.stage_id
    WHERE s.time >= g.start_time AND s.time <= g.end_time
),
summary AS (
    SELECT rider_slug, stage_id,
        max(end_time - start_time) AS duration,
        min(heartrate) AS min_heartrate,
        max(heartrate) AS max_heartrate,
        avg(heartrate) AS avg_heartrate,
        list({'lon': lon, 'lat': lat} ORDER BY e, lon, lat) FILTER (WHERE has_point AND round(e) % 3 = 0) AS line
    FROM windows
    GROUP BY rider_slug, stage_id
),
located AS (
    SELECT stage_id, line_no, lat, lon,
        lead(lat) OVER (PARTITION BY stage_id ORDER BY line_no) AS lat2,
        lead(lon) OVER (PARTITION BY stage_id ORDER BY line_no) AS lon2
    FROM lines
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) <= 90
),
seg_terms AS (
    SELECT stage_id,
        sin(radians(lat2 - lat) / 2) * sin(radians(lat2 - lat) / 2)
          + cos(radians(lat)) * cos(radians(lat2)) * (sin(radians(lon2 - lon) / 2) * sin(radians(lon2 - lon) / 2)) AS a_raw
    FROM located
),
lengths AS (
    SELECT l.stage_id,
        coalesce(sum(1.2742e7 * atan2(sqrt(CASE WHEN a_raw > 1 THEN 1e0 ELSE a_raw END),
                                      sqrt(1 - CASE WHEN a_raw > 1 THEN 1e0 ELSE a_raw END))), 0e0) AS route_length
    FROM (SELECT DISTINCT stage_id FROM lines) l
    LEFT JOIN seg_terms s ON s.stage_id = l.stage_id
    GROUP BY l.stage_id
),
info AS (
    SELECT
        CASE WHEN stage IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(stage, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(stage, '\.0$', '') AS BIGINT) END AS stage_n,
        CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE date END AS date
    FROM stages_info
),
dims AS (
    SELECT DISTINCT
        CASE WHEN length(CAST(stage_n AS VARCHAR)) >= 2 THEN CAST(stage_n AS VARCHAR)
             ELSE lpad(CAST(stage_n AS VARCHAR), 2, '0') END AS stage,
        date
    FROM info
    WHERE stage_n IS NOT NULL
),
results AS (
    SELECT
        s.rider_slug || '-' || s.stage_id AS id, s.rider_slug, s.stage_id, d.date, s.duration,
        s.min_heartrate, s.max_heartrate, s.avg_heartrate,
        CASE WHEN s.duration <> 0 THEN l.route_length / s.duration END AS speed
    FROM summary s
    LEFT JOIN dims d ON d.stage = s.stage_id
    LEFT JOIN lengths l ON l.stage_id = d.stage
)
SELECT rider_slug, count(*) AS stages, sum(duration) AS total_duration, avg(speed) AS mean_speed
FROM results
GROUP BY rider_slug
