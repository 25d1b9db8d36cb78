SELECT book_id, total_quantity,
       total_quantity - (SELECT count(*) FROM loans l WHERE l.book_id = b.book_id AND l.loan_end IS NULL) AS available
FROM books b
