-- Sector presence; exact counts are within any stated error.
SELECT sector, CAST(COUNT(DISTINCT organisation) AS BIGINT) AS organisations, CAST(COUNT(activity) AS BIGINT) AS activities,
    CAST(COALESCE(SUM(beneficiaries_targeted), 0) AS BIGINT) AS people_targeted,
    CAST(COALESCE(SUM(beneficiaries_reached), 0) AS BIGINT) AS people_reached
FROM three_w WHERE sector IS NOT NULL GROUP BY sector
