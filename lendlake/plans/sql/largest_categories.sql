SELECT c.category_name, count(b.book_id) AS count
FROM books b LEFT JOIN categories c ON c.category_id = b.category_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
