-- One Missing issue per file with missing targets.
WITH rows AS (SELECT DISTINCT obs_id, source_file, target FROM indicator_obs), c AS (
    SELECT source_file, CAST(COUNT(*) FILTER (WHERE (target IS NULL OR target IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS BIGINT) AS count FROM rows GROUP BY source_file
)
SELECT source_file, 'Missing' AS issue_type, 'target' AS column_name, count FROM c WHERE count > 0
