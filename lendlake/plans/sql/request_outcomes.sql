WITH outcomes AS (
    SELECT r.*,
           CASE WHEN EXISTS (FROM loans l WHERE l.queue_id IS NULL AND l.user_id = r.user_id
                                            AND l.book_id = r.book_id AND l.loan_start = r.ts) THEN 'loaned'
                WHEN EXISTS (FROM queues q WHERE q.user_id = r.user_id
                                             AND q.book_id = r.book_id AND q.queue_start = r.ts) THEN 'queued'
           END AS outcome
    FROM (SELECT DISTINCT event_id, user_id, book_id, ts FROM desk_events WHERE kind = 'request' AND ts IS NOT NULL) r
)
SELECT strftime(o.ts, '%Y-%m') AS month, b.library_id, count(*) AS requests,
       count(*) FILTER (outcome = 'loaned') AS loaned, count(*) FILTER (outcome = 'queued') AS queued,
       count(*) FILTER (outcome IS NULL) AS unrecorded
FROM outcomes o LEFT JOIN books b ON b.book_id = o.book_id
GROUP BY 1, 2
