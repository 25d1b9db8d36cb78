WITH delivery AS (
    SELECT * FROM raw_users WHERE length(email) <= 256 AND length(user_name) <= 256
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY src_pos) = 1
)
SELECT u.user_id, u.email, coalesce(d.user_name, u.user_name) AS user_name,
       CASE WHEN d.user_name <> u.user_name THEN 'updated' ELSE 'unchanged' END AS action
FROM users u LEFT JOIN delivery d ON d.email = u.email
UNION ALL
SELECT (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY src_pos), email, user_name, 'inserted'
FROM delivery WHERE email NOT IN (SELECT email FROM users)
