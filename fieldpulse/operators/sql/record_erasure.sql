-- Rows before, removed and after when banned accounts are erased.
WITH ids AS (SELECT id FROM app_users WHERE is_banned)
SELECT 'app_users' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_before,
    CAST(COUNT(*) FILTER (WHERE id IN (SELECT id FROM ids)) AS BIGINT) AS rows_removed,
    CAST(COUNT(*) FILTER (WHERE id NOT IN (SELECT id FROM ids)) AS BIGINT) AS rows_after FROM app_users
UNION ALL SELECT 'user_roles', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT id FROM ids)),
    COUNT(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM ids)) FROM user_roles
UNION ALL SELECT 'logins', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT id FROM ids)),
    COUNT(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM ids)) FROM logins
UNION ALL SELECT 'audit_logs', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT id FROM ids)),
    COUNT(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM ids)) FROM audit_logs
