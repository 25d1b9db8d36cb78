WITH times AS (
    SELECT book_id, greatest(loan_due, TIMESTAMP '2015-11-25') AS free_at FROM loans WHERE loan_end IS NULL
    UNION ALL
    SELECT book_id, TIMESTAMP '2015-11-25' FROM (SELECT book_id, unnest(range(total_quantity)) FROM books)
),
copies AS (
    SELECT t.book_id, t.free_at,
           b.total_quantity - row_number() OVER (PARTITION BY t.book_id ORDER BY t.free_at DESC) AS entry
    FROM times t JOIN books b ON b.book_id = t.book_id
),
line AS (
    SELECT q.queue_id, q.book_id, b.total_quantity,
           row_number() OVER (PARTITION BY q.book_id ORDER BY q.queue_id) - 1 AS place
    FROM queues q LEFT JOIN books b ON b.book_id = q.book_id AND b.total_quantity >= 1
    WHERE q.queue_end IS NULL
)
SELECT h.queue_id, h.book_id, c.free_at + to_days((14 * (h.place // h.total_quantity))::INT) AS ready_at
FROM line h LEFT JOIN copies c ON c.book_id = h.book_id AND c.entry = h.place % h.total_quantity
