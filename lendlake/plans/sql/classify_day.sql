WITH requests AS (
    SELECT DISTINCT event_id, user_id, book_id, ts FROM desk_events WHERE kind = 'request' AND ts::DATE = '2015-11-24'
), judged AS (
    SELECT r.event_id,
           (SELECT count(*) FROM loans l
            WHERE l.user_id = r.user_id AND l.loan_start < r.ts AND coalesce(l.loan_end, 'infinity') >= r.ts) AS n_loans,
           (SELECT count(*) FROM queues q
            WHERE q.user_id = r.user_id AND q.queue_start < r.ts AND coalesce(q.queue_end, 'infinity') >= r.ts)
           AS n_holds,
           b.total_quantity - (
               SELECT count(*) FROM loans l
               WHERE l.book_id = r.book_id AND l.loan_start < r.ts AND coalesce(l.loan_end, 'infinity') >= r.ts
           ) AS available
    FROM requests r JOIN books b ON b.book_id = r.book_id
    WHERE r.ts IS NOT NULL AND r.user_id IS NOT NULL
)
SELECT r.event_id, j.n_loans, j.n_holds, j.available,
       CASE WHEN j.event_id IS NULL THEN 'invalid'
            WHEN j.n_loans + j.n_holds >= 2 THEN 'cancelled'
            WHEN j.available <= 0 THEN 'queued'
            ELSE 'loaned'
       END AS status
FROM requests r LEFT JOIN judged j ON j.event_id = r.event_id
