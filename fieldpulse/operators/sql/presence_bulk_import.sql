-- Accepted 3W rows with import defaults.
SELECT id, organisation, sector, activity, COALESCE(admin1, '') AS admin1,
    COALESCE(beneficiaries_targeted, 0) AS beneficiaries_targeted, COALESCE(beneficiaries_reached, 0) AS beneficiaries_reached,
    COALESCE(reporting_period, '') AS reporting_period, 'Active' AS status, NULL::VARCHAR AS organisation_type
FROM three_w WHERE organisation IS NOT NULL AND sector IS NOT NULL AND activity IS NOT NULL
