-- Results frameworks, newest first.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, id ASC) AS BIGINT) AS position, id, programme_name, org_name, donor,
    start_date, end_date, created_at
FROM logframes
