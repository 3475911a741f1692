-- Best average power per recording over 5 s, 1 min, 5 min and 20 min windows [t, t + w),
-- counted only when the recording has a sample at or after t + w.
WITH base AS (
    SELECT DISTINCT * FROM race
    WHERE rider_slug IS NOT NULL AND stage_id IS NOT NULL AND activity_id IS NOT NULL
      AND time IS NOT NULL AND watts IS NOT NULL AND NOT isnan(watts)
),
per_time AS (
    SELECT rider_slug, stage_id, activity_id, time, sum(watts) AS ws, count(*) AS n
    FROM base GROUP BY ALL
),
last AS (
    SELECT rider_slug, stage_id, activity_id, max(time) AS last_time FROM base GROUP BY ALL
),
starts AS (SELECT *, unnest([5, 60, 300, 1200]) AS w FROM per_time),
means AS (
    SELECT s.rider_slug, s.stage_id, s.activity_id, s.w,
        (SELECT sum(o.ws) / sum(o.n) FROM per_time o
         WHERE o.rider_slug = s.rider_slug AND o.stage_id = s.stage_id AND o.activity_id = s.activity_id
           AND o.time >= s.time AND o.time < s.time + s.w) AS mean_w
    FROM starts s
    JOIN last l ON l.rider_slug = s.rider_slug AND l.stage_id = s.stage_id AND l.activity_id = s.activity_id
    WHERE s.time + s.w <= l.last_time
)
SELECT rider_slug, stage_id, activity_id, CAST(w AS INTEGER) AS window_s, max(mean_w) AS best_watts
FROM means
GROUP BY rider_slug, stage_id, activity_id, w
