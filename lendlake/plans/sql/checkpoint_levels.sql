WITH spans AS (
    SELECT true AS is_loan, user_id, book_id, loan_start AS began, loan_end AS ended FROM loans
    UNION ALL SELECT false, user_id, book_id, queue_start, queue_end FROM queues
), subjects AS (
    SELECT 'user' AS subject, user_id AS subject_id, is_loan, began, ended FROM spans
    UNION ALL SELECT 'book', book_id, is_loan, began, ended FROM spans
), days AS (
    SELECT DATE '2015-01-01' + elapsed::INTEGER AS day FROM range(28, 329, 28) steps(elapsed)
)
SELECT day, subject, subject_id, count(*) FILTER (is_loan) AS n_loans, count(*) FILTER (NOT is_loan) AS n_holds
FROM days JOIN subjects ON began < day AND (ended IS NULL OR ended >= day)
GROUP BY day, subject, subject_id
