-- Basic score per file: 100 minus 5 per issue.
WITH rows AS (SELECT DISTINCT obs_id, source_file, target FROM indicator_obs), c AS (
    SELECT source_file, CAST(CASE WHEN COUNT(*) FILTER (WHERE (target IS NULL OR target IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 THEN 1 ELSE 0 END AS BIGINT) AS total_issues
    FROM rows GROUP BY source_file
)
SELECT source_file, total_issues, CAST(greatest(0, 100 - 5 * total_issues) AS BIGINT) AS score,
    CASE WHEN total_issues = 0 THEN 'Pass' ELSE 'Fail' END AS status FROM c
