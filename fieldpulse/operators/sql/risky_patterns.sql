-- First risky-code rule per family.
WITH texts AS (SELECT 'documents' AS source_table, doc_id, text, source FROM documents UNION ALL SELECT 'audit_logs', id, details, NULL FROM audit_logs), scanned AS (
    SELECT * FROM texts WHERE text IS NOT NULL AND NOT (COALESCE(contains(source, 'venv'), false) OR COALESCE(contains(source, '__pycache__'), false))
), f AS (
    SELECT source_table, doc_id, 'sql' AS family,
        CASE WHEN regexp_matches(text, 'cursor\.execute\(f["'']\C*?\{') AND regexp_matches(text, 'cursor\.execute\(f["''][^\n]*\{') THEN 'fstring_sql'
             WHEN regexp_matches(text, 'cursor\.execute\(["''][^\n]*\+[^\n]*\+') THEN 'concatenated_sql' END AS rule,
        'critical' AS severity FROM scanned
    UNION ALL
    SELECT source_table, doc_id, 'xss', CASE WHEN contains(text, 'unsafe_allow_html=True') THEN 'unsafe_html' END, 'medium' FROM scanned
)
SELECT DISTINCT source_table, doc_id, family, rule, severity FROM f WHERE rule IS NOT NULL
