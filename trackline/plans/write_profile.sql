-- Profile of the race table as written: row count, column names and Spark SQL types in table order.
SELECT 'race' AS table_name, count(*) AS row_count,
    ['rider_slug', 'stage_id', 'activity_id', 'updated_at', 'time', 'latitude', 'longitude', 'altitude', 'temp', 'watts',
     'moving', 'velocity_smooth', 'grade_smooth', 'cadence', 'distance', 'heartrate'] AS column_names,
    ['string', 'bigint', 'string', 'date', 'double', 'double', 'double', 'double', 'double', 'double',
     'double', 'double', 'double', 'double', 'double', 'double'] AS column_types
FROM race
