-- One role per account; Standard User without a known role.
WITH prim AS (
    SELECT user_id, CASE min(role_id) WHEN 1 THEN 'Admin' WHEN 2 THEN 'Staff/Manager' WHEN 3 THEN 'Moderator' WHEN 4 THEN 'Programme Manager' WHEN 5 THEN 'M&E Officer' WHEN 6 THEN 'Standard User' WHEN 7 THEN 'Donor' END AS role FROM user_roles WHERE role_id BETWEEN 1 AND 7 GROUP BY user_id
), roles AS (
    SELECT u.id, COALESCE(p.role, 'Standard User') AS role FROM app_users u LEFT JOIN prim p ON p.user_id = u.id
)
SELECT id, role FROM roles
