SELECT l.loan_id, strftime(l.loan_start, '%Y-%m') AS month, b.title, b.author, c.category_name, o.library_name,
       u.user_name, date_diff('day', l.loan_start::DATE, l.loan_end::DATE)::INT AS loan_days,
       epoch_us(q.queue_end) - epoch_us(q.queue_start) AS wait_us
FROM loans l
LEFT JOIN books b ON b.book_id = l.book_id
LEFT JOIN categories c ON c.category_id = b.category_id
LEFT JOIN libraries o ON o.library_id = b.library_id
LEFT JOIN users u ON u.user_id = l.user_id
LEFT JOIN queues q ON q.queue_id = l.queue_id
