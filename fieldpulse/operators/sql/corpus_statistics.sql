-- Documents, lines, floored mean, longest and size score.
WITH l AS (
    SELECT CASE WHEN text IS NULL THEN 0 ELSE length(text) - length(replace(text, chr(10), ''))
        + CASE WHEN length(text) > 0 AND NOT ends_with(text, chr(10)) THEN 1 ELSE 0 END END AS lines FROM documents
), a AS (SELECT CAST(COUNT(*) AS BIGINT) AS documents, CAST(COALESCE(SUM(lines), 0) AS BIGINT) AS total_lines,
    CAST(COALESCE(MAX(lines), 0) AS BIGINT) AS longest FROM l)
SELECT documents, total_lines, CAST(CASE WHEN documents > 0 THEN total_lines // documents ELSE 0 END AS BIGINT) AS avg_lines, longest,
    CAST(CASE WHEN longest > 500 THEN 6 ELSE 7 END AS INTEGER) AS score FROM a
