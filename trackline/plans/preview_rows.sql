-- First five telemetry rows ordered by every column, ascending, NULLs first.
SELECT * FROM race
ORDER BY rider_slug NULLS FIRST, stage_id NULLS FIRST, activity_id NULLS FIRST, updated_at NULLS FIRST,
         time NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, altitude NULLS FIRST, temp NULLS FIRST,
         watts NULLS FIRST, moving NULLS FIRST, velocity_smooth NULLS FIRST, grade_smooth NULLS FIRST,
         cadence NULLS FIRST, distance NULLS FIRST, heartrate NULLS FIRST
LIMIT 5
