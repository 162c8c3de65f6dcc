-- The newest 50 failed attempts in the 24 hours up to 2026-07-01 UTC.
WITH logins_one AS (SELECT DISTINCT * FROM logins), f AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank FROM logins_one
    WHERE NOT successful AND created_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 24 HOUR
      AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT rank, id, user_id, identifier, ip_address, reason, created_at FROM f WHERE rank <= 50
