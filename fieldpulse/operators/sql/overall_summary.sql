-- Per programme: row count, count per status, totals and overall percent.
WITH analysed AS (
    SELECT *, achieved - target AS variance,
        CASE WHEN target > 0 THEN CASE WHEN abs((achieved / target * 100) * 10 - round_even((achieved / target * 100) * 10, 0)) = 0.5 AND ((achieved / target * 100) * 2 - ((achieved / target * 100) * 10 - (achieved / target * 100) * 8)) <> 0 THEN ((achieved / target * 100) * 10 + sign((achieved / target * 100) * 2 - ((achieved / target * 100) * 10 - (achieved / target * 100) * 8)) * 0.5) / 10 ELSE round_even((achieved / target * 100) * 10, 0) / 10 END ELSE 0.0 END AS pct_achievement
    FROM (
        SELECT obs_id, programme_id, source_file, row_no, indicator_name, sector, reporting_period, location,
            COALESCE(CASE WHEN regexp_full_match(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS target, COALESCE(CASE WHEN regexp_full_match(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS achieved
        FROM (SELECT DISTINCT * FROM indicator_obs)
    )
), rows AS (
    SELECT *, CASE WHEN pct_achievement >= 100 THEN 'Met/Exceeded' WHEN pct_achievement >= 80 THEN 'On Track' ELSE 'Off Track' END AS status,
        CASE WHEN target > 0 THEN achieved / target ELSE 0.0 END AS rate
    FROM analysed
), overall AS (
    SELECT programme_id, CAST(COUNT(*) AS BIGINT) AS total_indicators,
        CAST(COUNT(*) FILTER (WHERE status = 'Met/Exceeded') AS BIGINT) AS met,
        CAST(COUNT(*) FILTER (WHERE status = 'On Track') AS BIGINT) AS on_track,
        CAST(COUNT(*) FILTER (WHERE status = 'Off Track') AS BIGINT) AS off_track,
        SUM(target) AS total_target, SUM(achieved) AS total_achieved
    FROM rows GROUP BY programme_id
)
SELECT programme_id, total_indicators, met, on_track, off_track, total_target, total_achieved,
    CASE WHEN total_target > 0 THEN round_even((total_achieved / total_target * 100) * 10, 0) / 10 ELSE 0.0 END AS overall_pct
FROM overall
