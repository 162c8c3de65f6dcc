-- Requests whose address or browser differs from their session's.
WITH sessions AS (SELECT DISTINCT session_id, user_id, created_at, expires_at, ip_address, user_agent FROM logins WHERE successful AND session_id IS NOT NULL), m AS (
    SELECT a.id, a.session_id, a.user_id,
        COALESCE(a.ip_address <> '' AND s.ip_address <> '' AND a.ip_address <> s.ip_address, false) AS ip_mismatch,
        COALESCE(a.user_agent <> '' AND s.user_agent <> '' AND a.user_agent <> s.user_agent, false) AS agent_mismatch
    FROM audit_logs a JOIN sessions s ON s.session_id = a.session_id
)
SELECT * FROM m WHERE ip_mismatch OR agent_mismatch
