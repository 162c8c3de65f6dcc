-- Record ids of one programme's indicators and budget lines and all 3W rows.
SELECT 'indicator_obs' AS table_name, obs_id AS record_id FROM indicator_obs WHERE programme_id = 7
UNION ALL SELECT 'budget_lines', id FROM budget_lines WHERE programme_name = 'Resilient Livelihoods Programme 7'
UNION ALL SELECT 'three_w', id FROM three_w
