-- Accounts whose username, e-mail or name contains 'ka'.
WITH names AS (
    SELECT user_id, string_agg(CASE role_id WHEN 1 THEN 'Admin' WHEN 2 THEN 'Staff/Manager' WHEN 3 THEN 'Moderator' WHEN 4 THEN 'Programme Manager' WHEN 5 THEN 'M&E Officer' WHEN 6 THEN 'Standard User' WHEN 7 THEN 'Donor' END, ', ' ORDER BY CASE role_id WHEN 1 THEN 'Admin' WHEN 2 THEN 'Staff/Manager' WHEN 3 THEN 'Moderator' WHEN 4 THEN 'Programme Manager' WHEN 5 THEN 'M&E Officer' WHEN 6 THEN 'Standard User' WHEN 7 THEN 'Donor' END COLLATE "C") AS roles
    FROM user_roles WHERE role_id BETWEEN 1 AND 7 GROUP BY user_id
), listed AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY u.created_at DESC, u.id ASC) AS BIGINT) AS position, u.id, u.username, u.full_name,
        u.email, u.is_active, u.is_suspended, u.is_banned, u.email_verified, u.created_at, n.roles
    FROM app_users u LEFT JOIN names n ON n.user_id = u.id
)
SELECT position, id, username, full_name, email, roles FROM listed
WHERE lower(username) LIKE '%ka%' OR lower(email) LIKE '%ka%' OR lower(full_name) LIKE '%ka%'
