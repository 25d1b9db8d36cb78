WITH good_categories AS (
    SELECT category_id FROM categories
    QUALIFY row_number() OVER (PARTITION BY category_name ORDER BY category_id) = 1 AND length(category_name) <= 256
),
good_libraries AS (
    SELECT library_id FROM libraries
    QUALIFY row_number() OVER (PARTITION BY library_name ORDER BY library_id) = 1 AND length(library_name) <= 256
),
good_books AS (
    SELECT book_id FROM books
    WHERE length(title) <= 256 AND length(author) <= 256 AND total_quantity >= 0
      AND category_id IN (FROM good_categories) AND library_id IN (FROM good_libraries)
),
good_users AS (
    SELECT user_id FROM users
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY user_id) = 1
        AND length(email) <= 256 AND length(user_name) <= 256
),
good_queues AS (
    SELECT queue_id FROM queues WHERE user_id IN (FROM good_users) AND book_id IN (FROM good_books)
),
good_loans AS (
    SELECT loan_id FROM loans
    WHERE user_id IN (FROM good_users) AND book_id IN (FROM good_books)
      AND (queue_id IS NULL OR queue_id IN (FROM good_queues))
      AND loan_due > loan_start AND (loan_end IS NULL OR loan_end BETWEEN loan_start AND loan_due)
),
counts(table_name, offered, stored) AS (
    VALUES ('categories', (SELECT count(*) FROM categories), (SELECT count(*) FROM good_categories)),
           ('libraries', (SELECT count(*) FROM libraries), (SELECT count(*) FROM good_libraries)),
           ('books', (SELECT count(*) FROM books), (SELECT count(*) FROM good_books)),
           ('users', (SELECT count(*) FROM users), (SELECT count(*) FROM good_users)),
           ('queues', (SELECT count(*) FROM queues), (SELECT count(*) FROM good_queues)),
           ('loans', (SELECT count(*) FROM loans), (SELECT count(*) FROM good_loans))
)
SELECT table_name, offered, stored < offered AS refused, offered - stored AS quarantined, stored FROM counts
