-- Assignments per role id 1-7.
WITH r AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS role_id)
SELECT CAST(r.role_id AS BIGINT) AS role_id, CASE r.role_id WHEN 1 THEN 'Admin' WHEN 2 THEN 'Staff/Manager' WHEN 3 THEN 'Moderator' WHEN 4 THEN 'Programme Manager' WHEN 5 THEN 'M&E Officer' WHEN 6 THEN 'Standard User' WHEN 7 THEN 'Donor' END AS role,
    CAST((SELECT COUNT(*) FROM user_roles u WHERE u.role_id = r.role_id) AS BIGINT) AS users
FROM r
