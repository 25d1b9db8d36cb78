SELECT b.author, count(l.loan_id) AS loan_count
FROM loans l LEFT JOIN books b ON b.book_id = l.book_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
