SELECT m.date, c.category_name, m.count
FROM (SELECT strftime(l.loan_start, '%Y-%m') AS date, b.category_id, count(l.loan_id) AS count
      FROM loans l LEFT JOIN books b ON b.book_id = l.book_id GROUP BY ALL) m
LEFT JOIN categories c ON c.category_id = m.category_id
QUALIFY row_number() OVER (PARTITION BY m.date ORDER BY m.count DESC, m.category_id DESC NULLS FIRST) = 1
