WITH batch AS (
    SELECT DISTINCT event_id, user_id, book_id, ts FROM desk_events
    WHERE kind = 'request' AND ts > TIMESTAMP '2015-11-25'
),
known AS (
    SELECT r.*,
           (SELECT count(*) FROM loans l WHERE l.user_id = r.user_id AND l.loan_end IS NULL)
           + (SELECT count(*) FROM queues q WHERE q.user_id = r.user_id AND q.queue_end IS NULL)
           + row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts, r.event_id) <= 2 AS admitted,
           b.total_quantity - (SELECT count(*) FROM loans l WHERE l.book_id = r.book_id AND l.loan_end IS NULL) AS free
    FROM batch r JOIN users u ON u.user_id = r.user_id JOIN books b ON b.book_id = r.book_id
),
decided AS (
    SELECT event_id,
           CASE WHEN NOT admitted THEN 'cancelled'
                WHEN row_number() OVER (PARTITION BY book_id, admitted ORDER BY ts, event_id) > free THEN 'queued'
                ELSE 'loaned'
           END AS status
    FROM known
)
SELECT r.*, coalesce(d.status, 'invalid') AS status,
       CASE d.status WHEN 'loaned' THEN (SELECT coalesce(max(loan_id), 0) FROM loans)
                     WHEN 'queued' THEN (SELECT coalesce(max(queue_id), 0) FROM queues)
       END + row_number() OVER (PARTITION BY d.status ORDER BY r.ts, r.event_id) AS new_id,
       CASE d.status WHEN 'loaned' THEN r.ts + INTERVAL 14 DAY END AS loan_due
FROM batch r LEFT JOIN decided d ON d.event_id = r.event_id
