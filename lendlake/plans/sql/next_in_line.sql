SELECT q.book_id, q.queue_id, q.user_id,
       (SELECT count(*) FROM queues o WHERE o.book_id = q.book_id AND o.queue_end IS NULL AND o.queue_id < q.queue_id)
       AS skipped
FROM (SELECT * FROM queues q
      WHERE q.queue_end IS NULL AND (SELECT count(*) FROM loans l WHERE l.user_id = q.user_id AND l.loan_end IS NULL) < 2
      QUALIFY row_number() OVER (PARTITION BY q.book_id ORDER BY q.queue_id) = 1) q
