-- Expected day keys (2023-07-01 up to 2023-07-24) and stage keys ('01' to '21') against the data.
WITH days_expected AS (
    SELECT strftime(d, '%Y-%m-%d') AS k FROM range(DATE '2023-07-01', DATE '2023-07-24', INTERVAL 1 DAY) t(d)
),
days_present AS (SELECT DISTINCT strftime(updated_at, '%Y-%m-%d') AS k FROM race WHERE updated_at IS NOT NULL),
stages_expected AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS k FROM range(1, 22) t(i)),
stages_present AS (SELECT DISTINCT regexp_replace(file_name, '\.csv$', '') AS k FROM stage_routes)
SELECT 'day' AS kind, k AS partition_key, 'missing' AS status FROM days_expected WHERE k NOT IN (SELECT k FROM days_present)
UNION ALL SELECT 'day', k, 'unexpected' FROM days_present WHERE k NOT IN (SELECT k FROM days_expected)
UNION ALL SELECT 'stage', k, 'missing' FROM stages_expected WHERE k NOT IN (SELECT k FROM stages_present)
UNION ALL SELECT 'stage', k, 'unexpected' FROM stages_present WHERE k NOT IN (SELECT k FROM stages_expected)
