SELECT c.category_name, count(l.loan_id) AS loan_count
FROM loans l LEFT JOIN books b ON b.book_id = l.book_id LEFT JOIN categories c ON c.category_id = b.category_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
