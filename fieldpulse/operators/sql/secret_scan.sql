-- Texts that hard-code quoted secrets.
WITH texts AS (SELECT 'documents' AS source_table, doc_id, text, source FROM documents UNION ALL SELECT 'audit_logs', id, details, NULL FROM audit_logs)
SELECT DISTINCT source_table, doc_id, 'api_key' AS rule, 'critical' AS severity FROM texts WHERE regexp_matches(text, 'API_KEY[\s\x0b\x85\p{Z}]*=[\s\x0b\x85\p{Z}]*["''][^"'']+["'']') UNION ALL SELECT DISTINCT source_table, doc_id, 'password' AS rule, 'critical' AS severity FROM texts WHERE regexp_matches(text, 'PASSWORD[\s\x0b\x85\p{Z}]*=[\s\x0b\x85\p{Z}]*["''][^"'']+["'']') UNION ALL SELECT DISTINCT source_table, doc_id, 'secret' AS rule, 'critical' AS severity FROM texts WHERE regexp_matches(text, 'SECRET[\s\x0b\x85\p{Z}]*=[\s\x0b\x85\p{Z}]*["''][^"'']+["'']') UNION ALL SELECT DISTINCT source_table, doc_id, 'token' AS rule, 'critical' AS severity FROM texts WHERE regexp_matches(text, 'token[\s\x0b\x85\p{Z}]*=[\s\x0b\x85\p{Z}]*["''][a-zA-Z0-9]{20,}["'']')
