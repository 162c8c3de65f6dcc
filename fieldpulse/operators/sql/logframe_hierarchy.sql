-- Every framework entry with its parent and its path from the root; circles have none.
WITH RECURSIVE tree AS (
    SELECT e.id, e.id AS root_id, 0 AS depth, [e.id] AS path
    FROM logframe_entries e LEFT JOIN logframe_entries p ON p.id = e.parent_id WHERE p.id IS NULL
    UNION ALL
    SELECT e.id, t.root_id, t.depth + 1, list_append(t.path, e.id) FROM logframe_entries e JOIN tree t ON e.parent_id = t.id
)
SELECT e.id AS entry_id, e.logframe_id, e.level, e.description, e.parent_id, p.level AS parent_level,
    p.description AS parent_description, p.logframe_id AS parent_logframe_id, t.root_id, t.depth, t.path
FROM logframe_entries e LEFT JOIN logframe_entries p ON p.id = e.parent_id LEFT JOIN tree t ON t.id = e.id
