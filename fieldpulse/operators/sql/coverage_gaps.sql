-- Places served by fewer than two organisations.
WITH p AS (
    SELECT admin1, CAST(COUNT(DISTINCT organisation) AS BIGINT) AS organisations, CAST(COUNT(DISTINCT sector) AS BIGINT) AS sectors,
        CAST(COUNT(activity) AS BIGINT) AS activities, CAST(COALESCE(SUM(beneficiaries_reached), 0) AS BIGINT) AS people_reached
    FROM three_w WHERE admin1 IS NOT NULL GROUP BY admin1
)
SELECT *, CASE WHEN organisations = 0 THEN 'No Coverage' ELSE 'Single Organisation' END AS gap_type FROM p WHERE organisations < 2
