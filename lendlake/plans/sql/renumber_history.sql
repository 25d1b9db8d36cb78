SELECT l.loan_id, row_number() OVER (ORDER BY l.loan_start, l.loan_id) AS new_loan_id, q.new_queue_id
FROM loans l
LEFT JOIN (SELECT queue_id, row_number() OVER (ORDER BY queue_start, queue_id) AS new_queue_id FROM queues) q
  ON q.queue_id = l.queue_id
