-- Per organisation and type: distinct sectors and places, activities, people reached.
SELECT organisation, organisation_type, CAST(COUNT(DISTINCT sector) AS BIGINT) AS sectors,
    CAST(COUNT(DISTINCT admin1) AS BIGINT) AS locations, CAST(COUNT(activity) AS BIGINT) AS activities,
    CAST(COALESCE(SUM(beneficiaries_reached), 0) AS BIGINT) AS people_reached
FROM three_w WHERE organisation IS NOT NULL AND organisation_type IS NOT NULL GROUP BY organisation, organisation_type
