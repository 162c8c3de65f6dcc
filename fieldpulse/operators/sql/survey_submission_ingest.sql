-- Survey submissions in the standard indicator shape, as fetched last.
WITH s AS (SELECT form_uid, page_no, fetched_at, unnest(results) AS r, generate_subscripts(results, 1) AS place FROM survey_submissions),
latest AS (SELECT * FROM s WHERE r._uuid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY r._uuid ORDER BY fetched_at DESC, page_no DESC, form_uid DESC, place DESC) = 1)
SELECT r._uuid AS submission_uuid, form_uid, r._id AS submission_id, r."group_svc/indicator" AS indicator_name, r."group_svc/sector" AS sector,
    COALESCE(CASE WHEN regexp_full_match(regexp_replace(r."group_svc/target", '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r."group_svc/target", '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS target,
    COALESCE(CASE WHEN regexp_full_match(regexp_replace(r."group_svc/achieved", '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r."group_svc/achieved", '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS achieved,
    r."group_loc/admin1" AS location, r._submission_time AS submitted
FROM latest
