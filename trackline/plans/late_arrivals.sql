-- Recordings loaded after the day of their stage.
WITH info AS (
    SELECT DISTINCT
        CASE WHEN stage IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL
             WHEN regexp_full_match(stage, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(stage, '\.0$', '') AS BIGINT) END AS stage_n,
        TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS stage_date
    FROM stages_info
)
SELECT r.rider_slug, r.stage_id, r.activity_id, r.updated_at, i.stage_date,
    CAST(date_diff('day', i.stage_date, r.updated_at) AS INTEGER) AS days_late,
    count(*) AS rows
FROM race r
JOIN info i ON i.stage_n = r.stage_id
WHERE r.updated_at IS NOT NULL AND i.stage_date IS NOT NULL AND r.updated_at > i.stage_date
GROUP BY r.rider_slug, r.stage_id, r.activity_id, r.updated_at, i.stage_date
