-- Earlier attempts of the same identifier in the trailing 300 seconds.
WITH logins_one AS (SELECT DISTINCT * FROM logins), c AS (
    SELECT a.id, a.identifier, a.created_at,
        (SELECT COUNT(*) FROM logins_one b WHERE b.identifier = a.identifier AND b.created_at > a.created_at - INTERVAL 300 SECOND
            AND (b.created_at < a.created_at OR (b.created_at = a.created_at AND b.id < a.id))) AS earlier_attempts
    FROM logins_one a
)
SELECT id, identifier, created_at, CAST(earlier_attempts AS BIGINT) AS earlier_attempts, earlier_attempts < 10 AS within_limit FROM c
