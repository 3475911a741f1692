-- Telemetry rows where each value the results depend on is NULL or NaN.
SELECT 'rider_slug' AS column_name, count(*) FILTER (WHERE rider_slug IS NULL) AS null_rows FROM race
UNION ALL SELECT 'stage_id', count(*) FILTER (WHERE stage_id IS NULL) FROM race
UNION ALL SELECT 'time', count(*) FILTER (WHERE time IS NULL OR isnan(time)) FROM race
UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) FROM race
UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) FROM race
UNION ALL SELECT 'heartrate', count(*) FILTER (WHERE heartrate IS NULL OR isnan(heartrate)) FROM race
