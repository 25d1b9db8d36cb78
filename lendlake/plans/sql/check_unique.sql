WITH cells(table_name, column_name, row_id, cell) AS (
    SELECT 'libraries', 'library_id', library_id, library_id::VARCHAR FROM libraries
    UNION ALL SELECT 'categories', 'category_id', category_id, category_id::VARCHAR FROM categories
    UNION ALL SELECT 'books', 'book_id', book_id, book_id::VARCHAR FROM books
    UNION ALL SELECT 'users', 'user_id', user_id, user_id::VARCHAR FROM users
    UNION ALL SELECT 'queues', 'queue_id', queue_id, queue_id::VARCHAR FROM queues
    UNION ALL SELECT 'loans', 'loan_id', loan_id, loan_id::VARCHAR FROM loans
    UNION ALL SELECT 'libraries', 'library_name', library_id, library_name::VARCHAR FROM libraries
    UNION ALL SELECT 'categories', 'category_name', category_id, category_name::VARCHAR FROM categories
    UNION ALL SELECT 'users', 'email', user_id, email::VARCHAR FROM users
    UNION ALL SELECT 'raw_users', 'email', src_pos, email::VARCHAR FROM raw_users
    UNION ALL SELECT 'raw_holds', 'src_pos', src_pos, src_pos::VARCHAR FROM raw_holds
    UNION ALL SELECT 'raw_loans', 'src_pos', src_pos, src_pos::VARCHAR FROM raw_loans
)
SELECT DISTINCT table_name, column_name, row_id, count(*) OVER same AS occurrences, min(row_id) OVER same AS first_row_id
FROM cells WHERE cell IS NOT NULL
WINDOW same AS (PARTITION BY table_name, column_name, cell)
QUALIFY occurrences > 1
