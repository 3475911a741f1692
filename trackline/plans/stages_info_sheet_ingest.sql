-- The stages_info export typed by its contract.
SELECT
    CASE WHEN stage IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(stage, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(stage, '\.0$', '') AS BIGINT) END AS stage,
    CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE date END AS date,
    CASE WHEN start_latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(start_latitude, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(start_latitude AS DOUBLE) END AS start_latitude,
    CASE WHEN start_longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(start_longitude, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(start_longitude AS DOUBLE) END AS start_longitude,
    CASE WHEN start_0_latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(start_0_latitude, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(start_0_latitude AS DOUBLE) END AS start_0_latitude,
    CASE WHEN start_0_longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(start_0_longitude, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(start_0_longitude AS DOUBLE) END AS start_0_longitude,
    CASE WHEN end_latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(end_latitude, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(end_latitude AS DOUBLE) END AS end_latitude,
    CASE WHEN end_longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL WHEN regexp_full_match(end_longitude, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(end_longitude AS DOUBLE) END AS end_longitude,
    CASE WHEN start_label IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE start_label END AS start_label,
    CASE WHEN end_label IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE end_label END AS end_label
FROM stages_info
