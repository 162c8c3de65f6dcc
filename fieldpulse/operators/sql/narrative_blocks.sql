-- Heading and paragraph blocks of each document, blank lines dropped.
WITH l AS (
    SELECT doc_id, CAST(generate_subscripts(string_split(text, chr(10)), 1) AS BIGINT) AS line_no, unnest(string_split(text, chr(10))) AS line
    FROM documents WHERE text IS NOT NULL
)
SELECT doc_id, line_no, CASE WHEN starts_with(line, '##') THEN 'heading' ELSE 'paragraph' END AS kind,
    CASE WHEN starts_with(line, '##') THEN regexp_replace(replace(line, '#', ''), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')
         ELSE regexp_replace(line, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') END AS text
FROM l WHERE regexp_replace(line, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') <> ''
