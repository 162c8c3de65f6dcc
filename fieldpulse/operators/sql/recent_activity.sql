-- The newest 100 audited actions with the actor's username.
WITH r AS (
    SELECT a.*, CAST(ROW_NUMBER() OVER (ORDER BY a.created_at DESC, a.id DESC) AS INTEGER) AS rank FROM audit_logs a
)
SELECT r.rank, r.id, r.user_id, u.username, r.action, r.ip_address, r.created_at
FROM r LEFT JOIN app_users u ON u.id = r.user_id WHERE r.rank <= 100
