WITH RECURSIVE closed AS MATERIALIZED (
    SELECT l.loan_id, l.book_id, l.user_id, min(e.ts) AS loan_end,
           row_number() OVER (ORDER BY min(e.ts), l.loan_id) AS nth
    FROM loans l JOIN desk_events e ON e.loan_id = l.loan_id
    WHERE e.kind = 'return' AND l.loan_end IS NULL AND e.ts BETWEEN l.loan_start AND l.loan_due
    GROUP BY l.loan_id, l.book_id, l.user_id
),
waiting AS MATERIALIZED (
    SELECT c.nth, q.queue_id, q.user_id,
           (SELECT count(*) FROM loans l WHERE l.user_id = q.user_id AND l.loan_end IS NULL)
           - (SELECT count(*) FROM closed d WHERE d.user_id = q.user_id AND d.nth <= c.nth) AS old_loans
    FROM closed c LEFT JOIN queues q ON q.book_id = c.book_id AND q.queue_end IS NULL
),
steps(nth, queue_id, served, receivers) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT nth, queue_id, list_append(served, queue_id), list_append(receivers, user_id)
    FROM (SELECT nth, served, receivers, min(queue_id) FILTER (fits) AS queue_id,
                 arg_min(user_id, queue_id) FILTER (fits) AS user_id
          FROM (SELECT w.*, served, receivers, NOT list_contains(served, w.queue_id)
                       AND old_loans + len([u FOR u IN receivers IF u = w.user_id]) < 2 AS fits
                FROM steps s JOIN waiting w ON w.nth = s.nth + 1)
          GROUP BY nth, served, receivers)
),
paired AS (
    SELECT c.loan_id, c.book_id, c.loan_end, q.queue_id, q.user_id AS next_user_id,
           CASE WHEN q.queue_id IS NOT NULL THEN greatest(c.loan_end, q.queue_start) END AS handed_at
    FROM closed c JOIN steps s USING (nth) LEFT JOIN queues q ON q.queue_id = s.queue_id
)
SELECT *,
       CASE WHEN queue_id IS NOT NULL
            THEN (SELECT max(loan_id) FROM loans) + row_number() OVER (ORDER BY handed_at NULLS LAST, queue_id)
       END AS new_loan_id
FROM paired
