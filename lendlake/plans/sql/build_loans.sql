WITH timed_loans AS (
    SELECT * EXCLUDE (loan_start, loan_end),
           CASE WHEN isfinite(loan_start)
                THEN TIMESTAMP '2015-01-01' + to_microseconds(round(loan_start * 3600000000)::BIGINT) END AS began,
           CASE WHEN isfinite(loan_end)
                THEN TIMESTAMP '2015-01-01' + to_microseconds(round(loan_end * 3600000000)::BIGINT) END AS planned_end,
           CASE WHEN planned_end <= TIMESTAMP '2015-11-25' THEN planned_end END AS ended
    FROM (SELECT DISTINCT * FROM raw_loans)
    WHERE began IS NULL OR began <= TIMESTAMP '2015-11-25'
)
SELECT src_pos + 1 AS loan_id, book_id + 1 AS book_id, user_id + 1 AS user_id,
       CASE WHEN isfinite(queue_id) THEN trunc(queue_id)::BIGINT + 1 END AS queue_id,
       began AS loan_start, began + INTERVAL 14 DAY AS loan_due, ended AS loan_end,
       CASE WHEN book_id IS NULL OR user_id IS NULL OR began IS NULL THEN 'missing'
            WHEN ended < began OR ended > began + INTERVAL 14 DAY THEN 'bad_end'
       END AS reject_reason
FROM timed_loans
