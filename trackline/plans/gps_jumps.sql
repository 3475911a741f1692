-- Consecutive positions of one recording implying more than 30 m/s (haversine, R = 6,371,000 m).
WITH valid AS (
    SELECT rider_slug, stage_id, activity_id, time, latitude, longitude,
        row_number() OVER (PARTITION BY rider_slug, stage_id, activity_id, time ORDER BY latitude, longitude) AS rn
    FROM race
    WHERE time IS NOT NULL AND NOT isnan(time)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT isnan(latitude) AND NOT isnan(longitude)
),
kept AS (SELECT * FROM valid WHERE rn = 1),
paired AS (
    SELECT *,
        lead(time) OVER w AS t2, lead(latitude) OVER w AS lat2, lead(longitude) OVER w AS lon2
    FROM kept
    WINDOW w AS (PARTITION BY rider_slug, stage_id, activity_id ORDER BY time)
),
terms AS (
    SELECT *,
        sin(radians(lat2 - latitude) / 2) * sin(radians(lat2 - latitude) / 2)
          + cos(radians(latitude)) * cos(radians(lat2)) * (sin(radians(lon2 - longitude) / 2) * sin(radians(lon2 - longitude) / 2)) AS a_raw
    FROM paired WHERE t2 IS NOT NULL
),
jumps AS (
    SELECT rider_slug, stage_id, activity_id, time AS prev_time, t2 AS time,
        1.2742e7 * atan2(sqrt(CASE WHEN a_raw > 1 THEN 1e0 ELSE a_raw END), sqrt(1 - CASE WHEN a_raw > 1 THEN 1e0 ELSE a_raw END)) AS jump_m
    FROM terms
)
SELECT rider_slug, stage_id, activity_id, prev_time, time, jump_m, jump_m / (time - prev_time) AS speed_ms
FROM jumps
WHERE jump_m / (time - prev_time) > 30
