WITH activity(user_id, open_loan, open_hold) AS (
    SELECT user_id, loan_end IS NULL, false FROM loans UNION ALL SELECT user_id, false, queue_end IS NULL FROM queues
)
SELECT user_id, count(*) FILTER (open_loan) AS n_loans, count(*) FILTER (open_hold) AS n_holds,
       n_loans + n_holds < 2 AS can_request
FROM activity GROUP BY user_id
