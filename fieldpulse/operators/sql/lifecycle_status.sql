-- One account status per account.
SELECT id, CASE WHEN is_banned THEN 'Banned' WHEN is_suspended THEN 'Suspended' WHEN is_active THEN 'Active' ELSE 'Inactive' END AS status
FROM app_users
