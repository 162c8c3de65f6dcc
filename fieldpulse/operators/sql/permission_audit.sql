-- Audited permission actions marked allowed or denied for the actor's primary role.
WITH prim AS (
    SELECT user_id, CASE min(role_id) WHEN 1 THEN 'Admin' WHEN 2 THEN 'Staff/Manager' WHEN 3 THEN 'Moderator' WHEN 4 THEN 'Programme Manager' WHEN 5 THEN 'M&E Officer' WHEN 6 THEN 'Standard User' WHEN 7 THEN 'Donor' END AS role FROM user_roles WHERE role_id BETWEEN 1 AND 7 GROUP BY user_id
), roles AS (
    SELECT u.id, COALESCE(p.role, 'Standard User') AS role FROM app_users u LEFT JOIN prim p ON p.user_id = u.id
), grants AS (SELECT 'Admin' AS role, unnest(['data_input', 'data_quality', 'analysis', 'risk_prediction', 'dashboard', 'ai_report', 'logframe', 'data_responsibility', 'user_management', 'settings', 'audit_view', 'hdx', 'three_w', 'budget']) AS action UNION ALL SELECT 'Staff/Manager' AS role, unnest(['data_input', 'data_quality', 'analysis', 'dashboard', 'ai_report', 'logframe', 'hdx', 'three_w', 'budget', 'settings']) AS action UNION ALL SELECT 'Moderator' AS role, unnest(['data_quality', 'analysis', 'dashboard', 'ai_report', 'logframe', 'audit_view']) AS action UNION ALL SELECT 'Programme Manager' AS role, unnest(['data_input', 'data_quality', 'analysis', 'risk_prediction', 'dashboard', 'ai_report', 'logframe', 'hdx', 'three_w', 'budget']) AS action UNION ALL SELECT 'M&E Officer' AS role, unnest(['data_input', 'data_quality', 'analysis', 'logframe', 'hdx', 'three_w']) AS action UNION ALL SELECT 'Standard User' AS role, unnest(['data_input', 'data_quality', 'analysis', 'dashboard', 'ai_report']) AS action UNION ALL SELECT 'Donor' AS role, unnest(['dashboard', 'ai_report']) AS action)
SELECT a.id, a.user_id, a.action, r.role, COALESCE(g.role IS NOT NULL, false) AS allowed
FROM audit_logs a LEFT JOIN roles r ON r.id = a.user_id LEFT JOIN grants g ON g.role = r.role AND g.action = a.action
WHERE a.action IN ('data_input', 'data_quality', 'analysis', 'risk_prediction', 'dashboard', 'ai_report', 'logframe', 'data_responsibility', 'user_management', 'settings', 'audit_view', 'hdx', 'three_w', 'budget')
