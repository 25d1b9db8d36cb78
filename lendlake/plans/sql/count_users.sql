SELECT count(user_id) AS count FROM users
