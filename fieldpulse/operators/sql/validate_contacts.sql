-- E-mail, phone and name checks per account, and shared e-mail addresses.
WITH c AS (
    SELECT id, lower(regexp_replace(email, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS normalised_email,
        COALESCE(regexp_full_match(regexp_replace(email, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[^@\s\x0b\x85\p{Z}]+@[^@\s\x0b\x85\p{Z}]+\.[^@\s\x0b\x85\p{Z}]+'), false) AS email_valid,
        CASE WHEN phone IS NULL OR phone = '' THEN true
             ELSE regexp_full_match(regexp_replace(phone, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '\+?[0-9\-\s\x0b\x85\p{Z}]{7,20}') END AS phone_valid,
        COALESCE(length(regexp_replace(full_name, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) >= 3, false) AS name_valid
    FROM app_users
)
SELECT id, normalised_email, email_valid, phone_valid, name_valid,
    CASE WHEN normalised_email IS NULL THEN false ELSE COUNT(*) OVER (PARTITION BY normalised_email) > 1 END AS email_shared
FROM c
