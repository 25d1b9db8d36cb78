WITH linked AS (SELECT l, q FROM loans l JOIN queues q ON q.queue_id = l.queue_id)
SELECT 'other_user' AS issue, l.loan_id AS row_id FROM linked WHERE l.user_id <> q.user_id
UNION ALL SELECT 'other_book', l.loan_id FROM linked WHERE l.book_id <> q.book_id
UNION ALL SELECT 'other_time', l.loan_id FROM linked WHERE l.loan_start IS DISTINCT FROM q.queue_end
UNION ALL SELECT 'no_loan', queue_id FROM queues ANTI JOIN loans USING (queue_id) WHERE queue_end IS NOT NULL
UNION ALL SELECT 'several_loans', q.queue_id FROM linked GROUP BY q.queue_id HAVING count(*) > 1
