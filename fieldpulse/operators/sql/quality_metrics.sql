-- Per file: column kinds, missing cells, duplicates, completeness, uniqueness.
WITH rows AS (SELECT DISTINCT obs_id, source_file, indicator_code, indicator_name, sector, target, achieved, reporting_period, location, notes, data_source FROM indicator_obs),
stats AS (
    SELECT source_file, CAST(COUNT(*) AS BIGINT) AS n, CAST(SUM(CAST((indicator_code IS NULL OR indicator_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((target IS NULL OR target IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((achieved IS NULL OR achieved IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((reporting_period IS NULL OR reporting_period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((location IS NULL OR location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((notes IS NULL OR notes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((data_source IS NULL OR data_source IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER)) AS BIGINT) AS m,
        (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT CASE WHEN NOT (indicator_code IS NULL OR indicator_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN indicator_code END AS indicator_code, CASE WHEN NOT (indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN indicator_name END AS indicator_name, CASE WHEN NOT (sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN sector END AS sector, CASE WHEN NOT (target IS NULL OR target IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN target END AS target, CASE WHEN NOT (achieved IS NULL OR achieved IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN achieved END AS achieved, CASE WHEN NOT (reporting_period IS NULL OR reporting_period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN reporting_period END AS reporting_period, CASE WHEN NOT (location IS NULL OR location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN location END AS location, CASE WHEN NOT (notes IS NULL OR notes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN notes END AS notes, CASE WHEN NOT (data_source IS NULL OR data_source IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN data_source END AS data_source FROM rows r2 WHERE r2.source_file = rows.source_file)) AS distinct_rows
    FROM rows GROUP BY source_file
), s AS (SELECT *, n - distinct_rows AS d, 9 AS c FROM stats), kinds AS (SELECT source_file, (COUNT(*) FILTER (WHERE NOT (indicator_code IS NULL OR indicator_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 AND COUNT(*) FILTER (WHERE NOT (indicator_code IS NULL OR indicator_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT COALESCE(regexp_full_match(regexp_replace(indicator_code, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0) AS k_indicator_code, (COUNT(*) FILTER (WHERE NOT (indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 AND COUNT(*) FILTER (WHERE NOT (indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT COALESCE(regexp_full_match(regexp_replace(indicator_name, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0) AS k_indicator_name, (COUNT(*) FILTER (WHERE NOT (sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 AND COUNT(*) FILTER (WHERE NOT (sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT COALESCE(regexp_full_match(regexp_replace(sector, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0) AS k_sector, (COUNT(*) FILTER (WHERE NOT (target IS NULL OR target IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 AND COUNT(*) FILTER (WHERE NOT (target IS NULL OR target IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT COALESCE(regexp_full_match(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0) AS k_target, (COUNT(*) FILTER (WHERE NOT (achieved IS NULL OR achieved IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 AND COUNT(*) FILTER (WHERE NOT (achieved IS NULL OR achieved IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT COALESCE(regexp_full_match(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0) AS k_achieved, (COUNT(*) FILTER (WHERE NOT (reporting_period IS NULL OR reporting_period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 AND COUNT(*) FILTER (WHERE NOT (reporting_period IS NULL OR reporting_period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT COALESCE(regexp_full_match(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0) AS k_reporting_period, (COUNT(*) FILTER (WHERE NOT (location IS NULL OR location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 AND COUNT(*) FILTER (WHERE NOT (location IS NULL OR location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT COALESCE(regexp_full_match(regexp_replace(location, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0) AS k_location, (COUNT(*) FILTER (WHERE NOT (notes IS NULL OR notes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 AND COUNT(*) FILTER (WHERE NOT (notes IS NULL OR notes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT COALESCE(regexp_full_match(regexp_replace(notes, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0) AS k_notes, (COUNT(*) FILTER (WHERE NOT (data_source IS NULL OR data_source IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0 AND COUNT(*) FILTER (WHERE NOT (data_source IS NULL OR data_source IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT COALESCE(regexp_full_match(regexp_replace(data_source, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0) AS k_data_source FROM rows GROUP BY source_file)
SELECT s.source_file, CAST(9 AS INTEGER) AS total_columns, list_filter([CASE WHEN k_indicator_code THEN 'indicator_code' END, CASE WHEN k_indicator_name THEN 'indicator_name' END, CASE WHEN k_sector THEN 'sector' END, CASE WHEN k_target THEN 'target' END, CASE WHEN k_achieved THEN 'achieved' END, CASE WHEN k_reporting_period THEN 'reporting_period' END, CASE WHEN k_location THEN 'location' END, CASE WHEN k_notes THEN 'notes' END, CASE WHEN k_data_source THEN 'data_source' END], lambda x: x IS NOT NULL) AS numeric_columns, list_filter([CASE WHEN NOT k_indicator_code THEN 'indicator_code' END, CASE WHEN NOT k_indicator_name THEN 'indicator_name' END, CASE WHEN NOT k_sector THEN 'sector' END, CASE WHEN NOT k_target THEN 'target' END, CASE WHEN NOT k_achieved THEN 'achieved' END, CASE WHEN NOT k_reporting_period THEN 'reporting_period' END, CASE WHEN NOT k_location THEN 'location' END, CASE WHEN NOT k_notes THEN 'notes' END, CASE WHEN NOT k_data_source THEN 'data_source' END], lambda x: x IS NOT NULL) AS text_columns,
    m AS missing_cells, d AS duplicate_rows, 1 - m / (n * 9) AS completeness, 1 - d / n AS uniqueness,
    ((1 - m / (n * 9)) + (1 - d / n)) / 2 AS overall
FROM s JOIN kinds USING (source_file)
