-- Cells that differ between the two latest versions of the stage results metric. Within a
-- version exact repeats count once; NULL keys and keys with several distinct rows are left out.
WITH ids AS (SELECT DISTINCT snapshot_id FROM result_snapshots),
a_id AS (SELECT snapshot_id FROM ids ORDER BY snapshot_id DESC LIMIT 1 OFFSET 1),
b_id AS (SELECT max(snapshot_id) AS snapshot_id FROM ids),
a_rows AS (
    SELECT DISTINCT unique_key, rider_slug, stage_id, date, duration, min_heartrate, max_heartrate, avg_heartrate, speed
    FROM result_snapshots WHERE snapshot_id = (SELECT snapshot_id FROM a_id)
),
b_rows AS (
    SELECT DISTINCT unique_key, rider_slug, stage_id, date, duration, min_heartrate, max_heartrate, avg_heartrate, speed
    FROM result_snapshots WHERE snapshot_id = (SELECT snapshot_id FROM b_id)
),
a_ok AS (SELECT * FROM a_rows WHERE unique_key IN (SELECT unique_key FROM a_rows WHERE unique_key IS NOT NULL GROUP BY 1 HAVING count(*) = 1)),
b_ok AS (SELECT * FROM b_rows WHERE unique_key IN (SELECT unique_key FROM b_rows WHERE unique_key IS NOT NULL GROUP BY 1 HAVING count(*) = 1)),
pairs AS (SELECT a.unique_key, a.rider_slug AS a1, b.rider_slug AS b1, a.stage_id AS a2, b.stage_id AS b2, a.date AS a3, b.date AS b3,
                 a.duration AS a4, b.duration AS b4, a.min_heartrate AS a5, b.min_heartrate AS b5, a.max_heartrate AS a6, b.max_heartrate AS b6,
                 a.avg_heartrate AS a7, b.avg_heartrate AS b7, a.speed AS a8, b.speed AS b8
          FROM a_ok a JOIN b_ok b USING (unique_key)),
cells AS (
    SELECT unique_key, 'rider_slug' AS column_name, a1 IS DISTINCT FROM b1 AS differs FROM pairs
    UNION ALL SELECT unique_key, 'stage_id', a2 IS DISTINCT FROM b2 FROM pairs
    UNION ALL SELECT unique_key, 'date', a3 IS DISTINCT FROM b3 FROM pairs
    UNION ALL SELECT unique_key, 'duration', CASE WHEN a4 IS NULL OR b4 IS NULL THEN (a4 IS NULL) <> (b4 IS NULL) ELSE abs(a4 - b4) > 1e-9 * greatest(abs(a4), abs(b4)) END FROM pairs
    UNION ALL SELECT unique_key, 'min_heartrate', CASE WHEN a5 IS NULL OR b5 IS NULL THEN (a5 IS NULL) <> (b5 IS NULL) ELSE abs(a5 - b5) > 1e-9 * greatest(abs(a5), abs(b5)) END FROM pairs
    UNION ALL SELECT unique_key, 'max_heartrate', CASE WHEN a6 IS NULL OR b6 IS NULL THEN (a6 IS NULL) <> (b6 IS NULL) ELSE abs(a6 - b6) > 1e-9 * greatest(abs(a6), abs(b6)) END FROM pairs
    UNION ALL SELECT unique_key, 'avg_heartrate', CASE WHEN a7 IS NULL OR b7 IS NULL THEN (a7 IS NULL) <> (b7 IS NULL) ELSE abs(a7 - b7) > 1e-9 * greatest(abs(a7), abs(b7)) END FROM pairs
    UNION ALL SELECT unique_key, 'speed', CASE WHEN a8 IS NULL OR b8 IS NULL THEN (a8 IS NULL) <> (b8 IS NULL) ELSE abs(a8 - b8) > 1e-9 * greatest(abs(a8), abs(b8)) END FROM pairs
)
SELECT unique_key, column_name FROM cells WHERE differs
