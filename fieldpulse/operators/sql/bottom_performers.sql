-- Per programme, the three rows with the lowest rounded percent.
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
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY programme_id ORDER BY pct_achievement ASC, obs_id ASC) AS INTEGER) AS rank FROM rows
)
SELECT programme_id, rank, obs_id, CASE WHEN NOT (indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN indicator_name END AS indicator_name,
    CASE WHEN NOT (sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN sector END AS sector, pct_achievement, status
FROM ranked WHERE rank <= 3
