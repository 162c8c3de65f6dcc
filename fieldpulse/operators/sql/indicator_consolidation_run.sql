-- Uploads, survey submissions and loadable open-data resources as one table.
WITH s AS (SELECT form_uid, page_no, fetched_at, unnest(results) AS r, generate_subscripts(results, 1) AS place FROM survey_submissions),
latest AS (SELECT * FROM s WHERE r._uuid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY r._uuid ORDER BY fetched_at DESC, page_no DESC, form_uid DESC, place DESC) = 1), resources AS (SELECT unnest(resources) AS r FROM catalog_packages)
SELECT 'upload:' || obs_id AS record_key, programme_id, CASE WHEN indicator_code NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN indicator_code END AS indicator_code, CASE WHEN indicator_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN indicator_name END AS indicator_name,
    CASE WHEN sector NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN sector END AS sector, CASE WHEN regexp_full_match(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS target, CASE WHEN regexp_full_match(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS achieved,
    COALESCE(CASE WHEN reporting_period NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN reporting_period END, '') AS reporting_period, COALESCE(CASE WHEN location NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN location END, '') AS location, COALESCE(CASE WHEN notes NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN notes END, '') AS notes,
    CASE WHEN data_source NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN data_source END AS data_source
FROM (SELECT DISTINCT * FROM indicator_obs)
UNION ALL
SELECT 'survey:' || r._uuid, NULL, NULL, r."group_svc/indicator", r."group_svc/sector", COALESCE(CASE WHEN regexp_full_match(regexp_replace(r."group_svc/target", '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r."group_svc/target", '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0), COALESCE(CASE WHEN regexp_full_match(regexp_replace(r."group_svc/achieved", '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r."group_svc/achieved", '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0),
    '', COALESCE(r."group_loc/admin1", ''), '', 'Survey'
FROM latest
UNION ALL
SELECT 'catalogue:' || r.id, NULL, NULL, r.name, '', 0.0, CAST(COALESCE(r.size, 0) AS DOUBLE), 'HDX Import', '', '', 'HDX'
FROM resources WHERE r.id IS NOT NULL AND upper(r.format) IN ('CSV', 'XLSX', 'XLS')
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.name NULLS FIRST, r.size NULLS FIRST) = 1
