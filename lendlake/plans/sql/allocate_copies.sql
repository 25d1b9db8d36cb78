WITH usable AS (
    SELECT DISTINCT e.event_id, e.kind, e.ts, e.user_id, e.book_id, e.loan_id, greatest(b.total_quantity, 0) AS copies
    FROM desk_events e JOIN books b ON b.book_id = e.book_id
    WHERE e.ts IS NOT NULL
),
requests AS (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY ts, event_id) AS nth FROM usable WHERE kind = 'request'
),
first_returns AS (
    SELECT * FROM usable WHERE kind = 'return' AND loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY book_id, loan_id ORDER BY ts, event_id) = 1
),
freed AS (
    SELECT book_id, ts, row_number() OVER (PARTITION BY book_id ORDER BY ts, event_id) AS nth FROM first_returns
),
paired AS (
    SELECT r.*, f.ts AS freed_at, coalesce(r.nth <= r.copies OR f.ts < r.ts, false) AS at_once
    FROM requests r LEFT JOIN freed f ON f.book_id = r.book_id AND f.nth = r.nth - r.copies
)
SELECT event_id, book_id, user_id, ts, CASE WHEN at_once THEN 'loaned' ELSE 'queued' END AS status,
       CASE WHEN at_once THEN ts ELSE freed_at END AS granted_at
FROM paired
