-- Per programme and sector: totals, named-indicator count, percent as a ratio of sums, status.
WITH rows AS (
    SELECT DISTINCT ON (obs_id) obs_id, programme_id, sector, indicator_name,
        regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS t_txt,
        regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS a_txt
    FROM indicator_obs
), coerced AS (
    SELECT programme_id, sector, indicator_name,
        COALESCE(CASE WHEN regexp_full_match(t_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(t_txt AS DOUBLE) END, 0.0) AS target,
        COALESCE(CASE WHEN regexp_full_match(a_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(a_txt AS DOUBLE) END, 0.0) AS achieved
    FROM rows
    WHERE sector IS NOT NULL
      AND sector NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
), grouped AS (
    SELECT programme_id, sector,
        SUM(target) AS total_target, SUM(achieved) AS total_achieved,
        CAST(COUNT(*) FILTER (WHERE indicator_name IS NOT NULL AND indicator_name NOT IN
            ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS BIGINT) AS indicators
    FROM coerced GROUP BY programme_id, sector
), pct AS (
    SELECT *, CASE WHEN total_target <> 0
                   THEN round_even(total_achieved / total_target * 100 * 10, 0) / 10 END AS pct_achievement
    FROM grouped
)
SELECT programme_id, sector, total_target, total_achieved, indicators, pct_achievement,
    CASE WHEN total_target = 0 THEN CASE WHEN total_achieved > 0 THEN 'Met/Exceeded' ELSE 'Off Track' END
         WHEN pct_achievement >= 100 THEN 'Met/Exceeded'
         WHEN pct_achievement >= 80 THEN 'On Track'
         ELSE 'Off Track' END AS status
FROM pct
