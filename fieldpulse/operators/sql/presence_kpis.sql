-- Headline 3W counts.
SELECT CAST(COUNT(DISTINCT organisation) AS BIGINT) AS organisations, CAST(COUNT(DISTINCT sector) AS BIGINT) AS sectors,
    CAST(COUNT(DISTINCT admin1) AS BIGINT) AS locations, CAST(COALESCE(SUM(beneficiaries_reached), 0) AS BIGINT) AS people_reached
FROM three_w
