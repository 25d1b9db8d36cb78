WITH spans AS (
    SELECT true AS is_loan, user_id, book_id, loan_start AS began, loan_end AS ended FROM loans
    WHERE loan_end IS NULL OR loan_end >= loan_start
    UNION ALL
    SELECT false, user_id, book_id, queue_start, queue_end FROM queues
    WHERE queue_end IS NULL OR queue_end >= queue_start
),
instants AS (SELECT user_id, began AS ts FROM spans UNION SELECT user_id, ended FROM spans WHERE ended IS NOT NULL)
SELECT i.user_id, i.ts, count(*) FILTER (s.is_loan) AS n_loans, count(*) FILTER (NOT s.is_loan) AS n_holds
FROM instants i JOIN spans s ON s.user_id = i.user_id AND s.began <= i.ts AND coalesce(s.ended, 'infinity') > i.ts
GROUP BY 1, 2 HAVING count(*) > 2
