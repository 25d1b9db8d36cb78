SELECT count(category_id) AS count FROM categories
