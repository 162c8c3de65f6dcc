-- Rows whose achieved part of the target lies far outside the quartiles of the same indicator.
WITH typed AS (
    SELECT obs_id, programme_id, CASE WHEN indicator_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN indicator_name END AS indicator_name, CASE WHEN regexp_full_match(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS target, CASE WHEN regexp_full_match(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS achieved
    FROM (SELECT DISTINCT * FROM indicator_obs)
), rated AS (
    SELECT obs_id, programme_id, indicator_name, lower(regexp_replace(indicator_name, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS k, achieved / target AS rate
    FROM typed WHERE indicator_name IS NOT NULL AND achieved IS NOT NULL AND target > 0
), usual AS (SELECT k, quantile_cont(rate, 0.25) AS q1, quantile_cont(rate, 0.75) AS q3 FROM rated GROUP BY k)
SELECT obs_id, programme_id, indicator_name, rate, q1, q3, CASE WHEN rate < q1 THEN 'low' ELSE 'high' END AS direction
FROM rated JOIN usual USING (k)
WHERE rate < q1 - 1.5 * (q3 - q1) OR rate > q3 + 1.5 * (q3 - q1)
