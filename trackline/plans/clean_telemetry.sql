-- Staged telemetry: padded stage key, a point, NaN readings as NULL, the original swapped
-- coordinate bounds (latitude within ±180, longitude within ±90).
SELECT
    rider_slug,
    CASE WHEN stage_id IS NULL THEN NULL
         WHEN length(CAST(stage_id AS VARCHAR)) >= 2 THEN CAST(stage_id AS VARCHAR)
         ELSE lpad(CAST(stage_id AS VARCHAR), 2, '0') END AS stage_id,
    activity_id,
    updated_at,
    CASE WHEN isnan(time) THEN NULL ELSE time END AS time,
    latitude,
    longitude,
    CASE WHEN abs(latitude) <= 90 THEN {'lon': longitude, 'lat': latitude} END AS point,
    CASE WHEN isnan(altitude) THEN NULL ELSE altitude END AS altitude,
    CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
    CASE WHEN isnan(watts) THEN NULL ELSE watts END AS watts,
    CASE WHEN isnan(moving) THEN NULL ELSE moving END AS moving,
    CASE WHEN isnan(velocity_smooth) THEN NULL ELSE velocity_smooth END AS velocity_smooth,
    CASE WHEN isnan(grade_smooth) THEN NULL ELSE grade_smooth END AS grade_smooth,
    CASE WHEN isnan(cadence) THEN NULL ELSE cadence END AS cadence,
    CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance,
    CASE WHEN isnan(heartrate) THEN NULL ELSE heartrate END AS heartrate
FROM race
WHERE latitude BETWEEN -180 AND 180
  AND longitude BETWEEN -90 AND 90
  AND NOT isnan(latitude)
  AND NOT isnan(longitude)
