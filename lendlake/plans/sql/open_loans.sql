SELECT loan_id, user_id, book_id, loan_due, loan_due < TIMESTAMP '2015-11-25' AS overdue
FROM loans WHERE loan_end IS NULL
