-- Per metric key across stored versions: versions holding it, versions where it conflicts,
-- changes between consecutive non-conflicting versions, first and last version.
WITH rows AS (
    SELECT DISTINCT snapshot_id, unique_key, rider_slug, stage_id, date, duration, min_heartrate, max_heartrate, avg_heartrate, speed
    FROM result_snapshots WHERE unique_key IS NOT NULL
),
per_version AS (
    SELECT unique_key, snapshot_id, count(*) AS n,
        min({'rider_slug': rider_slug, 'stage_id': stage_id, 'date': date, 'duration': duration, 'min_heartrate': min_heartrate,
             'max_heartrate': max_heartrate, 'avg_heartrate': avg_heartrate, 'speed': speed}) AS row
    FROM rows GROUP BY unique_key, snapshot_id
),
clean AS (
    SELECT unique_key, snapshot_id, row, lag(row) OVER (PARTITION BY unique_key ORDER BY snapshot_id) AS prev_row,
        row_number() OVER (PARTITION BY unique_key ORDER BY snapshot_id) AS rn
    FROM per_version WHERE n = 1
),
changes AS (
    SELECT unique_key, count(*) FILTER (WHERE rn > 1 AND row IS DISTINCT FROM prev_row) AS changes FROM clean GROUP BY unique_key
)
SELECT p.unique_key, count(*) AS versions, count(*) FILTER (WHERE n > 1) AS conflicts,
    coalesce(max(c.changes), 0) AS changes, min(p.snapshot_id) AS first_snapshot, max(p.snapshot_id) AS last_snapshot
FROM per_version p LEFT JOIN changes c USING (unique_key)
GROUP BY p.unique_key
