SELECT b.book_id, b.total_quantity - count(*) + count(l.loan_end) AS available,
       max(greatest(l.loan_start, l.loan_end)) AS last_event_ts
FROM books b JOIN loans l ON l.book_id = b.book_id
GROUP BY b.book_id, b.total_quantity
