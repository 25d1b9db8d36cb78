WITH happenings(kind, ref_id, ts, user_id, book_id, phase) AS (
    SELECT 'loan', loan_id, loan_start, user_id, book_id, CASE WHEN queue_id IS NULL THEN 0 ELSE 2 END FROM loans
    UNION ALL SELECT 'return', loan_id, loan_end, user_id, book_id, 1 FROM loans
    UNION ALL SELECT 'hold', queue_id, queue_start, user_id, book_id, 0 FROM queues
    UNION ALL SELECT 'hold_end', queue_id, queue_end, user_id, book_id, 2 FROM queues
)
SELECT *, row_number() OVER (ORDER BY ts, phase, kind, ref_id) AS seq FROM happenings WHERE ts IS NOT NULL
