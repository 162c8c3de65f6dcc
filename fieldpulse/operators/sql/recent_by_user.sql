-- Per account the newest 50 audited actions and 20 login attempts.
WITH logins_one AS (SELECT DISTINCT * FROM logins), e AS (
    SELECT user_id, 'audit' AS kind, id AS event_id, created_at, ip_address, action AS detail FROM audit_logs WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, 'login', id, created_at, ip_address, reason FROM logins_one WHERE user_id IS NOT NULL
), r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY user_id, kind ORDER BY created_at DESC, event_id DESC) AS INTEGER) AS rank FROM e)
SELECT user_id, kind, rank, event_id, created_at, ip_address, detail FROM r
WHERE rank <= CASE WHEN kind = 'audit' THEN 50 ELSE 20 END
