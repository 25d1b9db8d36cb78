SELECT count(book_id) AS count FROM books
