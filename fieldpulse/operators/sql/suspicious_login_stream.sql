-- The stream form of suspicious_logins has the same rows.
WITH logins_one AS (SELECT DISTINCT * FROM logins), o AS (
    SELECT id, user_id, created_at, ip_address,
        LAG(ip_address) OVER w AS previous_ip, LAG(created_at) OVER w AS prev_ts, ROW_NUMBER() OVER w AS r
    FROM logins_one WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)
)
SELECT id, user_id, created_at, ip_address, previous_ip,
    CAST(epoch_us(created_at) - epoch_us(prev_ts) AS DOUBLE) / 1000000 AS seconds_since_previous
FROM o WHERE r > 1 AND epoch_us(created_at) - epoch_us(prev_ts) < 60000000 AND ip_address IS DISTINCT FROM previous_ip
