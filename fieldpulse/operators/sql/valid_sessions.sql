-- Sessions valid at 2026-07-01 UTC with the owner's primary role.
WITH prim AS (
    SELECT user_id, CASE min(role_id) WHEN 1 THEN 'Admin' WHEN 2 THEN 'Staff/Manager' WHEN 3 THEN 'Moderator' WHEN 4 THEN 'Programme Manager' WHEN 5 THEN 'M&E Officer' WHEN 6 THEN 'Standard User' WHEN 7 THEN 'Donor' END AS role FROM user_roles WHERE role_id BETWEEN 1 AND 7 GROUP BY user_id
), roles AS (
    SELECT u.id, COALESCE(p.role, 'Standard User') AS role FROM app_users u LEFT JOIN prim p ON p.user_id = u.id
), sessions AS (SELECT DISTINCT session_id, user_id, created_at, expires_at, ip_address, user_agent FROM logins WHERE successful AND session_id IS NOT NULL)
SELECT s.session_id, s.user_id, s.created_at, s.expires_at, r.role
FROM sessions s JOIN app_users u ON u.id = s.user_id LEFT JOIN roles r ON r.id = s.user_id
WHERE s.created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND s.expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND u.is_active AND NOT u.is_suspended AND NOT u.is_banned AND u.email_verified
