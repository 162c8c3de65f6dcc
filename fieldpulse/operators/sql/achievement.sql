-- Per indicator row: coerced measures, variance, percent achievement and status.
WITH rows AS (
    SELECT DISTINCT ON (obs_id) obs_id, programme_id,
        regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS t_txt,
        regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS a_txt
    FROM indicator_obs
), coerced AS (
    SELECT obs_id, programme_id,
        COALESCE(CASE WHEN regexp_full_match(t_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(t_txt AS DOUBLE) END, 0.0) AS target,
        COALESCE(CASE WHEN regexp_full_match(a_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(a_txt AS DOUBLE) END, 0.0) AS achieved
    FROM rows
), raw AS (
    SELECT *, achieved - target AS variance,
        CASE WHEN target > 0 THEN achieved / target * 100 END AS x
    FROM coerced
), rounded AS (
    SELECT *,
        CASE WHEN x IS NULL THEN 0.0
             WHEN abs(x * 10 - round_even(x * 10, 0)) = 0.5 AND (x * 2 - (x * 10 - x * 8)) <> 0
                 THEN (x * 10 + sign(x * 2 - (x * 10 - x * 8)) * 0.5) / 10
             ELSE round_even(x * 10, 0) / 10 END AS pct_achievement
    FROM raw
)
SELECT obs_id, programme_id, target, achieved, variance, pct_achievement,
    CASE WHEN pct_achievement >= 100 THEN 'Met/Exceeded'
         WHEN pct_achievement >= 80 THEN 'On Track'
         ELSE 'Off Track' END AS status
FROM rounded
