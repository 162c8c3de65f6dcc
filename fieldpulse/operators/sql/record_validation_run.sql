-- Rejected records with the names of the rules they break.
WITH t AS (
    SELECT 'three_w' AS table_name, id AS record_id, list_filter([
        CASE WHEN organisation IS NULL OR regexp_replace(organisation, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') = '' THEN 'missing_organisation' END,
        CASE WHEN sector IS NULL OR regexp_replace(sector, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') = '' THEN 'missing_sector' END,
        CASE WHEN activity IS NULL OR regexp_replace(activity, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') = '' THEN 'missing_activity' END,
        CASE WHEN admin1 IS NULL OR regexp_replace(admin1, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') = '' THEN 'missing_admin1' END,
        CASE WHEN beneficiaries_targeted < 0 THEN 'negative_targeted' END,
        CASE WHEN beneficiaries_reached < 0 THEN 'negative_reached' END], lambda x: x IS NOT NULL) AS violations
    FROM three_w
    UNION ALL
    SELECT 'budget_lines', id, list_filter([
        CASE WHEN programme_name IS NULL OR regexp_replace(programme_name, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') = '' THEN 'missing_programme' END,
        CASE WHEN budget_line IS NULL OR regexp_replace(budget_line, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') = '' THEN 'missing_line' END,
        CASE WHEN total_budget IS NULL OR total_budget <= 0 THEN 'nonpositive_budget' END], lambda x: x IS NOT NULL)
    FROM budget_lines
    UNION ALL
    SELECT 'expenditure', id, list_filter([CASE WHEN amount IS NULL OR amount <= 0 THEN 'nonpositive_amount' END], lambda x: x IS NOT NULL)
    FROM expenditure
    UNION ALL
    SELECT 'logframe_entries', id, list_filter([
        CASE WHEN description IS NULL OR regexp_replace(description, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') = '' THEN 'missing_description' END], lambda x: x IS NOT NULL)
    FROM logframe_entries
)
SELECT table_name, record_id, violations FROM t WHERE len(violations) > 0
