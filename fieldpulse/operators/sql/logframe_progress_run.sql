-- Each framework entry's indicator with what its programme has reported for it.
WITH reported AS (
    SELECT programme_id, lower(regexp_replace(indicator_name, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS name, COUNT(*) AS reports, SUM(COALESCE(CASE WHEN regexp_full_match(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0)) AS total_achieved
    FROM (SELECT DISTINCT * FROM indicator_obs) GROUP BY ALL
), joined AS (
    SELECT e.id AS entry_id, e.logframe_id, f.programme_id, e.level, e.indicator, e.baseline, e.target,
        CAST(COALESCE(r.reports, 0) AS BIGINT) AS reports, r.total_achieved,
        CASE WHEN r.reports IS NULL THEN NULL WHEN e.target > 0 THEN round_even(r.total_achieved / e.target * 100 * 10, 0) / 10 ELSE 0.0 END AS pct_of_target
    FROM logframe_entries e JOIN logframes f ON e.logframe_id = f.id
    LEFT JOIN reported r ON r.programme_id = f.programme_id AND r.name = lower(regexp_replace(e.indicator, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'))
    WHERE regexp_replace(e.indicator, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') <> ''
)
SELECT *, CASE WHEN pct_of_target >= 100 THEN 'Met/Exceeded' WHEN pct_of_target >= 80 THEN 'On Track' WHEN pct_of_target IS NOT NULL THEN 'Off Track' END AS status
FROM joined
