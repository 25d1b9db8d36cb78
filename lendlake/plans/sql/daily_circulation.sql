WITH spans AS (
    SELECT true AS is_loan, user_id, book_id, loan_start AS began, loan_end AS ended FROM loans
    WHERE loan_end IS NULL OR loan_end >= loan_start
    UNION ALL
    SELECT false, user_id, book_id, queue_start, queue_end FROM queues
    WHERE queue_end IS NULL OR queue_end >= queue_start
),
dated AS (
    SELECT b.library_id, s.is_loan, s.began::DATE AS first_day, coalesce(s.ended::DATE, 'infinity') AS last_day
    FROM spans s JOIN books b ON b.book_id = s.book_id
),
calendar AS (
    SELECT library_id, unnest(generate_series(DATE '2015-01-01', DATE '2015-11-25', INTERVAL 1 DAY))::DATE AS day
    FROM libraries
)
SELECT c.library_id, c.day,
       count(*) FILTER (is_loan AND first_day = c.day) AS loans_started,
       count(*) FILTER (is_loan AND last_day = c.day) AS loans_returned,
       count(*) FILTER (NOT is_loan AND first_day = c.day) AS holds_placed,
       count(*) FILTER (is_loan AND last_day > c.day) AS loans_out,
       count(*) FILTER (NOT is_loan AND last_day > c.day) AS holds_waiting
FROM calendar c LEFT JOIN dated d ON d.library_id = c.library_id AND d.first_day <= c.day AND d.last_day >= c.day
GROUP BY 1, 2
