-- Framework entries in level order, numbered within each framework.
WITH e AS (
    SELECT e.*, CASE e.level WHEN 'Goal' THEN 1 WHEN 'Outcome' THEN 2 WHEN 'Output' THEN 3 WHEN 'Activity' THEN 4 END AS level_rank
    FROM logframe_entries e
)
SELECT e.logframe_id, f.programme_name, f.donor, e.id AS entry_id,
    CAST(ROW_NUMBER() OVER (PARTITION BY e.logframe_id ORDER BY e.level_rank, e.id) AS BIGINT) AS position,
    e.level, CAST(e.level_rank AS INTEGER) AS level_rank, e.description, e.indicator, e.means_of_verification, e.assumptions,
    e.target, e.baseline, e.responsible_party, e.timeline
FROM e JOIN logframes f ON e.logframe_id = f.id WHERE e.level_rank IS NOT NULL
