-- Per recording: sample counts, time span, load days and missing values.
SELECT rider_slug, stage_id, activity_id,
    count(*) AS samples,
    count(DISTINCT CASE WHEN isnan(time) THEN NULL ELSE time END) AS distinct_times,
    min(CASE WHEN isnan(time) THEN NULL ELSE time END) AS first_time,
    max(CASE WHEN isnan(time) THEN NULL ELSE time END) AS last_time,
    count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)) AS null_position_rows,
    count(*) FILTER (WHERE heartrate IS NULL OR isnan(heartrate)) AS null_heartrate_rows,
    min(updated_at) AS first_updated_at,
    max(updated_at) AS last_updated_at
FROM race
GROUP BY rider_slug, stage_id, activity_id
