SELECT s.queue_id, s.book_id, s.queue_end, first(p.queue_id ORDER BY p.queue_start, p.queue_id) AS passed_queue_id
FROM queues s
JOIN queues p
  ON p.book_id = s.book_id AND p.queue_start < s.queue_start AND coalesce(p.queue_end, 'infinity') > s.queue_end
WHERE s.queue_id IN (SELECT queue_id FROM loans)
GROUP BY 1, 2, 3
