-- Typed indicator rows, one per obs_id, missing cells null.
SELECT obs_id, programme_id, source_file, row_no,
    CASE WHEN NOT (indicator_code IS NULL OR indicator_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN indicator_code END AS indicator_code, CASE WHEN NOT (indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN indicator_name END AS indicator_name, CASE WHEN NOT (sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN sector END AS sector,
    CASE WHEN regexp_full_match(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS target, CASE WHEN regexp_full_match(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS achieved,
    COALESCE(CASE WHEN NOT (reporting_period IS NULL OR reporting_period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN reporting_period END, '') AS reporting_period, COALESCE(CASE WHEN NOT (location IS NULL OR location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN location END, '') AS location,
    COALESCE(CASE WHEN NOT (notes IS NULL OR notes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN notes END, '') AS notes, CASE WHEN NOT (data_source IS NULL OR data_source IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN data_source END AS data_source, uploaded_at
FROM (SELECT DISTINCT * FROM indicator_obs)
