SELECT queue_id, user_id, book_id, queue_start,
       row_number() OVER (PARTITION BY book_id ORDER BY queue_id) AS position,
       count(*) OVER (PARTITION BY book_id) AS line_length
FROM queues WHERE queue_end IS NULL
