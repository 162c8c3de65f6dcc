-- Failures that bring an identifier to five within fifteen minutes.
WITH logins_one AS (SELECT DISTINCT * FROM logins), f AS (SELECT * FROM logins_one WHERE NOT successful), c AS (
    SELECT a.id, a.identifier, a.created_at,
        (SELECT COUNT(*) FROM f b WHERE b.identifier = a.identifier AND b.created_at > a.created_at - INTERVAL 900 SECOND
            AND (b.created_at < a.created_at OR (b.created_at = a.created_at AND b.id <= a.id))) AS failures_in_window
    FROM f a
)
SELECT id, identifier, created_at, CAST(failures_in_window AS BIGINT) AS failures_in_window FROM c WHERE failures_in_window >= 5
