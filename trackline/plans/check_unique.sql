-- Metric keys held by more than one row within one snapshot version.
SELECT snapshot_id, unique_key, sum(copies) AS occurrences, count(*) AS distinct_rows
FROM (
    SELECT snapshot_id, taken_at, unique_key, rider_slug, stage_id, date, duration,
           min_heartrate, max_heartrate, avg_heartrate, speed, count(*) AS copies
    FROM result_snapshots
    WHERE unique_key IS NOT NULL
    GROUP BY ALL
)
GROUP BY snapshot_id, unique_key
HAVING sum(copies) > 1
