-- Records loaded per table, with the columns that took a default.
SELECT 'budget_lines' AS table_name, id AS record_id, CAST([] AS VARCHAR[]) AS defaulted FROM budget_lines
UNION ALL SELECT 'expenditure', id, [] FROM expenditure
UNION ALL SELECT 'logframes', id, [] FROM logframes
UNION ALL SELECT 'reports', doc_id, [] FROM documents
UNION ALL SELECT 'three_w', id, list_filter([
        CASE WHEN beneficiaries_targeted IS NULL THEN 'beneficiaries_targeted' END,
        CASE WHEN beneficiaries_reached IS NULL THEN 'beneficiaries_reached' END], lambda x: x IS NOT NULL)
    FROM three_w WHERE organisation IS NOT NULL AND sector IS NOT NULL AND activity IS NOT NULL
UNION ALL SELECT 'logframe_entries', id, list_filter([
        CASE WHEN indicator IS NULL THEN 'indicator' END,
        CASE WHEN means_of_verification IS NULL THEN 'means_of_verification' END,
        CASE WHEN assumptions IS NULL THEN 'assumptions' END,
        CASE WHEN target IS NULL THEN 'target' END,
        CASE WHEN baseline IS NULL THEN 'baseline' END,
        CASE WHEN responsible_party IS NULL THEN 'responsible_party' END,
        CASE WHEN timeline IS NULL THEN 'timeline' END], lambda x: x IS NOT NULL)
    FROM logframe_entries
