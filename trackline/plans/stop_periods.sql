-- Runs of consecutive not-moving samples of one recording lasting at least 60 seconds.
WITH base AS (
    SELECT DISTINCT * FROM race WHERE time IS NOT NULL AND moving IS NOT NULL
),
ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY rider_slug, stage_id, activity_id
                           ORDER BY time, moving DESC, latitude NULLS FIRST, longitude NULLS FIRST, altitude NULLS FIRST,
                                    temp NULLS FIRST, watts NULLS FIRST, velocity_smooth NULLS FIRST, grade_smooth NULLS FIRST,
                                    cadence NULLS FIRST, distance NULLS FIRST, heartrate NULLS FIRST, updated_at NULLS FIRST) AS pos
    FROM base
),
flagged AS (
    SELECT *,
        lag(moving) OVER (PARTITION BY rider_slug, stage_id, activity_id ORDER BY pos) AS prev_moving
    FROM ordered
),
runs AS (
    SELECT *,
        sum(CASE WHEN moving = 0 AND (prev_moving IS NULL OR prev_moving <> 0) THEN 1 ELSE 0 END)
            OVER (PARTITION BY rider_slug, stage_id, activity_id ORDER BY pos) AS run_id
    FROM flagged
),
stops AS (
    SELECT rider_slug, stage_id, activity_id, run_id,
        min(time) AS stop_start, max(time) AS stop_end, count(*) AS samples,
        first(latitude ORDER BY pos) AS latitude, first(longitude ORDER BY pos) AS longitude
    FROM runs
    WHERE moving = 0
    GROUP BY rider_slug, stage_id, activity_id, run_id
)
SELECT rider_slug, stage_id, activity_id, stop_start, stop_end, samples, latitude, longitude
FROM stops
WHERE stop_end - stop_start >= 60
