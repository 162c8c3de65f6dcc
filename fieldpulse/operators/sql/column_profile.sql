-- Per column of the landed indicator table: type, non-null, null and distinct counts.
SELECT CAST(1 AS INTEGER) AS ordinal, 'obs_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(obs_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(obs_id) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT obs_id) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(2 AS INTEGER) AS ordinal, 'source_file' AS column_name, 'string' AS data_type, CAST(COUNT(source_file) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(source_file) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT source_file) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(3 AS INTEGER) AS ordinal, 'row_no' AS column_name, 'bigint' AS data_type, CAST(COUNT(row_no) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(row_no) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT row_no) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(4 AS INTEGER) AS ordinal, 'programme_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(programme_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(programme_id) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT programme_id) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(5 AS INTEGER) AS ordinal, 'indicator_code' AS column_name, 'string' AS data_type, CAST(COUNT(indicator_code) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(indicator_code) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT indicator_code) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(6 AS INTEGER) AS ordinal, 'indicator_name' AS column_name, 'string' AS data_type, CAST(COUNT(indicator_name) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(indicator_name) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT indicator_name) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(7 AS INTEGER) AS ordinal, 'sector' AS column_name, 'string' AS data_type, CAST(COUNT(sector) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(sector) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT sector) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(8 AS INTEGER) AS ordinal, 'target' AS column_name, 'string' AS data_type, CAST(COUNT(target) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(target) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT target) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(9 AS INTEGER) AS ordinal, 'achieved' AS column_name, 'string' AS data_type, CAST(COUNT(achieved) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(achieved) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT achieved) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(10 AS INTEGER) AS ordinal, 'reporting_period' AS column_name, 'string' AS data_type, CAST(COUNT(reporting_period) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(reporting_period) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT reporting_period) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(11 AS INTEGER) AS ordinal, 'location' AS column_name, 'string' AS data_type, CAST(COUNT(location) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(location) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT location) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(12 AS INTEGER) AS ordinal, 'notes' AS column_name, 'string' AS data_type, CAST(COUNT(notes) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(notes) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT notes) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(13 AS INTEGER) AS ordinal, 'data_source' AS column_name, 'string' AS data_type, CAST(COUNT(data_source) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(data_source) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT data_source) AS BIGINT) AS distinct_values FROM indicator_obs
UNION ALL
SELECT CAST(14 AS INTEGER) AS ordinal, 'uploaded_at' AS column_name, 'timestamp' AS data_type, CAST(COUNT(uploaded_at) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(uploaded_at) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT uploaded_at) AS BIGINT) AS distinct_values FROM indicator_obs
