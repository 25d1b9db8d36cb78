SELECT 'books' AS table_name, 'negative_quantity' AS rule, book_id AS row_id FROM books WHERE total_quantity < 0
UNION ALL SELECT 'loans', 'due_not_after_start', loan_id FROM loans WHERE loan_due <= loan_start
UNION ALL SELECT 'loans', 'due_not_14_days', loan_id FROM loans WHERE loan_due <> loan_start + INTERVAL 14 DAY
UNION ALL SELECT 'loans', 'end_outside_term', loan_id FROM loans WHERE loan_end < loan_start OR loan_end > loan_due
