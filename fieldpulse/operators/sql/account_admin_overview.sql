-- Account, session and failed-login counts at 2026-07-01 UTC.
SELECT
    (SELECT CAST(COUNT(*) AS BIGINT) FROM app_users) AS total_users,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM app_users WHERE is_active AND NOT is_suspended AND NOT is_banned) AS active_users,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM app_users WHERE is_suspended) AS suspended_users,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM app_users WHERE is_banned) AS banned_users,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM app_users WHERE NOT email_verified) AS unverified_users,
    (SELECT CAST(COUNT(DISTINCT session_id) AS BIGINT) FROM logins WHERE successful AND expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') AS active_sessions,
    (SELECT CAST(COUNT(DISTINCT id) AS BIGINT) FROM logins WHERE NOT successful
        AND created_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 24 HOUR AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') AS failed_logins_24h
