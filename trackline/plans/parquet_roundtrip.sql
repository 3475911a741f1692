-- Result snapshots written with millisecond timestamps and read back (taken_at truncated to ms).
SELECT snapshot_id, make_timestamptz(epoch_ms(taken_at) * 1000) AS taken_at, unique_key, rider_slug, stage_id, date,
    duration, min_heartrate, max_heartrate, avg_heartrate, speed
FROM result_snapshots
