SELECT 'stock_not_back' AS issue, book_id AS row_id FROM books
WHERE book_id IN (SELECT book_id FROM loans WHERE loan_end IS NULL)
UNION ALL SELECT 'open_hold', queue_id FROM queues WHERE queue_end IS NULL
UNION ALL SELECT 'open_loan', loan_id FROM loans WHERE loan_end IS NULL
