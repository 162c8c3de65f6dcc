-- Achievement, its change and spend of every programme by calendar quarter.
WITH obs AS (
    SELECT programme_id, COALESCE(CASE WHEN regexp_full_match(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS target, COALESCE(CASE WHEN regexp_full_match(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS achieved,
    CASE
        WHEN regexp_full_match(lower(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), '[0-9]{4}-q[1-4]') THEN upper(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'))
        WHEN regexp_full_match(lower(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), 'q[1-4]\s+[0-9]{4}') THEN right(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), 4) || '-Q' || substr(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), 2, 1)
        WHEN regexp_full_match(lower(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), '(january|february|march|april|may|june|july|august|september|october|november|december)\s+[0-9]{4}')
            THEN strftime(strptime(regexp_replace(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '\s+', ' '), '%B %Y'), '%Y') || '-Q' || quarter(strptime(regexp_replace(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '\s+', ' '), '%B %Y'))
    END AS quarter
    FROM (SELECT DISTINCT * FROM indicator_obs)
), totals AS (
    SELECT programme_id, quarter, COUNT(*) AS indicators, SUM(target) AS total_target, SUM(achieved) AS total_achieved
    FROM obs WHERE quarter IS NOT NULL GROUP BY ALL
), results AS (
    SELECT *, CASE WHEN total_target > 0 THEN round_even((total_achieved / total_target * 100) * 10, 0) / 10 ELSE 0.0 END AS overall_pct FROM totals
), changed AS (SELECT *, overall_pct - lag(overall_pct) OVER (PARTITION BY programme_id ORDER BY quarter) AS pct_change FROM results),
paid AS (SELECT budget_line_id, amount, CASE
        WHEN regexp_full_match(lower(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), '[0-9]{4}-q[1-4]') THEN upper(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'))
        WHEN regexp_full_match(lower(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), 'q[1-4]\s+[0-9]{4}') THEN right(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), 4) || '-Q' || substr(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), 2, 1)
        WHEN regexp_full_match(lower(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), '(january|february|march|april|may|june|july|august|september|october|november|december)\s+[0-9]{4}')
            THEN strftime(strptime(regexp_replace(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '\s+', ' '), '%B %Y'), '%Y') || '-Q' || quarter(strptime(regexp_replace(regexp_replace(reporting_period, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '\s+', ' '), '%B %Y'))
    END AS quarter FROM expenditure),
spend AS (
    SELECT p.programme_id, paid.quarter, SUM(paid.amount) AS s
    FROM (SELECT programme_id, MIN(programme_name) AS programme_name FROM logframes WHERE programme_id IN (SELECT programme_id FROM indicator_obs) GROUP BY ALL) p
    JOIN budget_lines b USING (programme_name) JOIN paid ON paid.budget_line_id = b.id
    WHERE paid.quarter IS NOT NULL GROUP BY ALL
)
SELECT programme_id, quarter, CAST(COALESCE(indicators, 0) AS BIGINT) AS indicators, total_target, total_achieved, overall_pct, pct_change,
    CAST(COALESCE(s, 0) AS DECIMAL(28,2)) AS spent
FROM changed FULL JOIN spend USING (programme_id, quarter)
