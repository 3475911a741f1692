-- Telemetry rows inside the world's bounds: latitude in [-90, 90], longitude in [-180, 180].
SELECT * FROM race
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT isnan(latitude) AND NOT isnan(longitude)
