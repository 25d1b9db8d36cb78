WITH report(table_name, rule, column_name, violations) AS (
    SELECT 'libraries', 'not_null', 'library_id', count(*) - count(library_id) FROM libraries
    UNION ALL SELECT 'libraries', 'not_null', 'library_name', count(*) - count(library_name) FROM libraries
    UNION ALL SELECT 'categories', 'not_null', 'category_id', count(*) - count(category_id) FROM categories
    UNION ALL SELECT 'categories', 'not_null', 'category_name', count(*) - count(category_name) FROM categories
    UNION ALL SELECT 'books', 'not_null', 'book_id', count(*) - count(book_id) FROM books
    UNION ALL SELECT 'books', 'not_null', 'title', count(*) - count(title) FROM books
    UNION ALL SELECT 'books', 'not_null', 'author', count(*) - count(author) FROM books
    UNION ALL SELECT 'books', 'not_null', 'category_id', count(*) - count(category_id) FROM books
    UNION ALL SELECT 'books', 'not_null', 'library_id', count(*) - count(library_id) FROM books
    UNION ALL SELECT 'books', 'not_null', 'total_quantity', count(*) - count(total_quantity) FROM books
    UNION ALL SELECT 'users', 'not_null', 'user_id', count(*) - count(user_id) FROM users
    UNION ALL SELECT 'users', 'not_null', 'email', count(*) - count(email) FROM users
    UNION ALL SELECT 'users', 'not_null', 'user_name', count(*) - count(user_name) FROM users
    UNION ALL SELECT 'queues', 'not_null', 'queue_id', count(*) - count(queue_id) FROM queues
    UNION ALL SELECT 'queues', 'not_null', 'queue_start', count(*) - count(queue_start) FROM queues
    UNION ALL SELECT 'queues', 'not_null', 'user_id', count(*) - count(user_id) FROM queues
    UNION ALL SELECT 'queues', 'not_null', 'book_id', count(*) - count(book_id) FROM queues
    UNION ALL SELECT 'loans', 'not_null', 'loan_id', count(*) - count(loan_id) FROM loans
    UNION ALL SELECT 'loans', 'not_null', 'book_id', count(*) - count(book_id) FROM loans
    UNION ALL SELECT 'loans', 'not_null', 'user_id', count(*) - count(user_id) FROM loans
    UNION ALL SELECT 'loans', 'not_null', 'loan_start', count(*) - count(loan_start) FROM loans
    UNION ALL SELECT 'loans', 'not_null', 'loan_due', count(*) - count(loan_due) FROM loans
    UNION ALL SELECT 'libraries', 'unique', 'library_id', count(*)
        FROM (SELECT 1 FROM libraries QUALIFY count(library_id) OVER (PARTITION BY library_id) > 1)
    UNION ALL SELECT 'categories', 'unique', 'category_id', count(*)
        FROM (SELECT 1 FROM categories QUALIFY count(category_id) OVER (PARTITION BY category_id) > 1)
    UNION ALL SELECT 'books', 'unique', 'book_id', count(*)
        FROM (SELECT 1 FROM books QUALIFY count(book_id) OVER (PARTITION BY book_id) > 1)
    UNION ALL SELECT 'users', 'unique', 'user_id', count(*)
        FROM (SELECT 1 FROM users QUALIFY count(user_id) OVER (PARTITION BY user_id) > 1)
    UNION ALL SELECT 'queues', 'unique', 'queue_id', count(*)
        FROM (SELECT 1 FROM queues QUALIFY count(queue_id) OVER (PARTITION BY queue_id) > 1)
    UNION ALL SELECT 'loans', 'unique', 'loan_id', count(*)
        FROM (SELECT 1 FROM loans QUALIFY count(loan_id) OVER (PARTITION BY loan_id) > 1)
    UNION ALL SELECT 'libraries', 'unique', 'library_name', count(*)
        FROM (SELECT 1 FROM libraries QUALIFY count(library_name) OVER (PARTITION BY library_name) > 1)
    UNION ALL SELECT 'categories', 'unique', 'category_name', count(*)
        FROM (SELECT 1 FROM categories QUALIFY count(category_name) OVER (PARTITION BY category_name) > 1)
    UNION ALL SELECT 'users', 'unique', 'email', count(*)
        FROM (SELECT 1 FROM users QUALIFY count(email) OVER (PARTITION BY email) > 1)
    UNION ALL SELECT 'books', 'foreign_key', 'category_id', count(category_id)
        FROM books ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'books', 'foreign_key', 'library_id', count(library_id)
        FROM books ANTI JOIN libraries USING (library_id)
    UNION ALL SELECT 'queues', 'foreign_key', 'user_id', count(user_id)
        FROM queues ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'queues', 'foreign_key', 'book_id', count(book_id)
        FROM queues ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'loans', 'foreign_key', 'book_id', count(book_id)
        FROM loans ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'loans', 'foreign_key', 'user_id', count(user_id)
        FROM loans ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'loans', 'foreign_key', 'queue_id', count(queue_id)
        FROM loans ANTI JOIN queues USING (queue_id)
    UNION ALL SELECT 'libraries', 'length', 'library_name', count(*) FROM libraries WHERE length(library_name) > 256
    UNION ALL SELECT 'categories', 'length', 'category_name', count(*) FROM categories WHERE length(category_name) > 256
    UNION ALL SELECT 'books', 'length', 'title', count(*) FROM books WHERE length(title) > 256
    UNION ALL SELECT 'books', 'length', 'author', count(*) FROM books WHERE length(author) > 256
    UNION ALL SELECT 'users', 'length', 'email', count(*) FROM users WHERE length(email) > 256
    UNION ALL SELECT 'users', 'length', 'user_name', count(*) FROM users WHERE length(user_name) > 256
    UNION ALL SELECT 'books', 'check', 'total_quantity', count(*) FROM books WHERE total_quantity < 0
    UNION ALL SELECT 'loans', 'check', 'loan_due', count(*) FROM loans WHERE loan_due <= loan_start
    UNION ALL SELECT 'loans', 'check', 'loan_end', count(*) FROM loans
        WHERE loan_end < loan_start OR loan_end > loan_due
)
SELECT * FROM report
