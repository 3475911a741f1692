-- Consecutive distinct sample times of one recording more than 30 seconds apart.
WITH times AS (
    SELECT DISTINCT rider_slug, stage_id, activity_id, time
    FROM race WHERE time IS NOT NULL AND NOT isnan(time)
),
paired AS (
    SELECT *, lead(time) OVER (PARTITION BY rider_slug, stage_id, activity_id ORDER BY time) AS next_time
    FROM times
)
SELECT rider_slug, stage_id, activity_id, time AS gap_start, next_time AS gap_end, next_time - time AS gap_seconds
FROM paired
WHERE next_time - time > 30
