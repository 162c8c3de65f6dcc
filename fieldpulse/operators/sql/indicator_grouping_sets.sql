-- The four indicator roll-ups in one table, tagged by grouping.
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
), g AS (
    SELECT 'sector' AS grouping, programme_id, sector, NULL::VARCHAR AS reporting_period, NULL::VARCHAR AS location,
        SUM(target) AS total_target, SUM(achieved) AS total_achieved,
        CAST(COUNT(*) FILTER (WHERE NOT (indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS BIGINT) AS indicators
    FROM rows WHERE NOT (sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) GROUP BY programme_id, sector
    UNION ALL
    SELECT 'period', programme_id, NULL, reporting_period, NULL, SUM(target), SUM(achieved), NULL
    FROM rows WHERE NOT (reporting_period IS NULL OR reporting_period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) GROUP BY programme_id, reporting_period
    UNION ALL
    SELECT 'location', programme_id, NULL, NULL, location, SUM(target), SUM(achieved),
        CAST(COUNT(*) FILTER (WHERE NOT (indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS BIGINT)
    FROM rows WHERE NOT (location IS NULL OR location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) GROUP BY programme_id, location
    UNION ALL
    SELECT 'period_sector', programme_id, sector, reporting_period, NULL, SUM(target), SUM(achieved), NULL
    FROM rows WHERE NOT (reporting_period IS NULL OR reporting_period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND NOT (sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
    GROUP BY programme_id, reporting_period, sector
), p AS (SELECT *, CASE WHEN total_target <> 0 THEN round_even((total_achieved / total_target * 100) * 10, 0) / 10 END AS pct_achievement FROM g)
SELECT grouping, programme_id, sector, reporting_period, location, total_target, total_achieved, indicators,
    pct_achievement, CASE WHEN grouping = 'sector' THEN CASE WHEN total_target = 0 THEN CASE WHEN total_achieved > 0 THEN 'Met/Exceeded' ELSE 'Off Track' END WHEN pct_achievement >= 100 THEN 'Met/Exceeded' WHEN pct_achievement >= 80 THEN 'On Track' ELSE 'Off Track' END END AS status
FROM p
