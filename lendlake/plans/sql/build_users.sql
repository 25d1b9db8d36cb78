SELECT src_pos + 1 AS user_id, email, user_name,
       CASE WHEN email IS NULL OR user_name IS NULL THEN 'missing'
            WHEN length(email) > 256 OR length(user_name) > 256 THEN 'too_long'
            WHEN row_number() OVER (PARTITION BY email ORDER BY src_pos) > 1 THEN 'repeated_email'
       END AS reject_reason
FROM raw_users
