SELECT 'loan' AS source, loan_id AS row_id, user_id, book_id, loan_start AS start_ts,
       CASE WHEN loan_end <= TIMESTAMP '2015-07-02' THEN loan_end END AS end_ts
FROM loans WHERE loan_start <= TIMESTAMP '2015-07-02'
UNION ALL
SELECT 'hold', queue_id, user_id, book_id, queue_start, CASE WHEN queue_end <= TIMESTAMP '2015-07-02' THEN queue_end END
FROM queues WHERE queue_start <= TIMESTAMP '2015-07-02'
