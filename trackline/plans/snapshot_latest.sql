-- Every metric key's distinct rows from the latest version that holds it.
WITH rows AS (
    SELECT DISTINCT unique_key, snapshot_id, rider_slug, stage_id, date, duration, min_heartrate, max_heartrate, avg_heartrate, speed
    FROM result_snapshots WHERE unique_key IS NOT NULL
)
SELECT * FROM rows r
WHERE snapshot_id = (SELECT max(snapshot_id) FROM rows x WHERE x.unique_key = r.unique_key)
