WITH texts(table_name, column_name, row_id, cell) AS (
    SELECT 'libraries', 'library_name', library_id, library_name FROM libraries
    UNION ALL SELECT 'categories', 'category_name', category_id, category_name FROM categories
    UNION ALL SELECT 'books', 'title', book_id, title FROM books
    UNION ALL SELECT 'books', 'author', book_id, author FROM books
    UNION ALL SELECT 'users', 'email', user_id, email FROM users
    UNION ALL SELECT 'users', 'user_name', user_id, user_name FROM users
    UNION ALL SELECT 'raw_catalog', 'title', src_pos, title FROM raw_catalog
    UNION ALL SELECT 'raw_catalog', 'author', src_pos, author FROM raw_catalog
    UNION ALL SELECT 'raw_catalog', 'category_name', src_pos, category_name FROM raw_catalog
    UNION ALL SELECT 'raw_users', 'email', src_pos, email FROM raw_users
    UNION ALL SELECT 'raw_users', 'user_name', src_pos, user_name FROM raw_users
)
SELECT table_name, column_name, row_id, length(cell)::INT AS n_chars FROM texts WHERE length(cell) > 256
