SELECT l.book_id, b.title, b.author, avg(epoch_us(l.loan_end) - epoch_us(l.loan_start)) AS avg_loan_duration
FROM loans l LEFT JOIN books b ON b.book_id = l.book_id
GROUP BY 1, 2, 3 HAVING count(l.loan_end) > 0
ORDER BY 4 DESC, 1 LIMIT 10
