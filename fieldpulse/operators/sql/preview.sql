-- The first five rows of every uploaded file by (row_no, obs_id), as landed.
WITH rows AS (SELECT DISTINCT * FROM indicator_obs), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file ORDER BY row_no, obs_id) AS r FROM rows
)
SELECT source_file, row_no, obs_id, indicator_name, sector, target, achieved FROM ranked WHERE r <= 5
