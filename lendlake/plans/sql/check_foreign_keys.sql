WITH orphans(table_name, column_name, row_id, missing_id) AS (
    SELECT 'books', 'category_id', book_id, category_id FROM books ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'books', 'library_id', book_id, library_id FROM books ANTI JOIN libraries USING (library_id)
    UNION ALL SELECT 'queues', 'user_id', queue_id, user_id FROM queues ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'queues', 'book_id', queue_id, book_id FROM queues ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'loans', 'book_id', loan_id, book_id FROM loans ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'loans', 'user_id', loan_id, user_id FROM loans ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'loans', 'queue_id', loan_id, queue_id FROM loans ANTI JOIN queues USING (queue_id)
)
SELECT * FROM orphans WHERE missing_id IS NOT NULL
