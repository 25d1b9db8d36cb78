SELECT m.date, b.title, m.count
FROM (SELECT strftime(loan_start, '%Y-%m') AS date, book_id, count(loan_id) AS count FROM loans GROUP BY ALL) m
LEFT JOIN books b ON b.book_id = m.book_id
QUALIFY row_number() OVER (PARTITION BY m.date ORDER BY m.count DESC, m.book_id DESC) = 1
