WITH paused AS (
    SELECT *, date_diff('day', lag(loan_start::DATE) OVER (PARTITION BY user_id ORDER BY loan_start), loan_start::DATE)
              AS pause
    FROM loans
),
favourites AS (
    SELECT l.user_id, b.category_id FROM loans l JOIN books b ON b.book_id = l.book_id GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY count(*) DESC, b.category_id DESC) = 1
)
SELECT u.user_id, count(l.loan_id) AS n_loans, (SELECT count(*) FROM queues q WHERE q.user_id = u.user_id) AS n_holds,
       count(DISTINCT l.book_id) AS n_books, max(l.loan_start) AS last_loan_start,
       avg(epoch_us(l.loan_end) - epoch_us(l.loan_start)) / 3600000000 AS avg_loan_hours,
       max(l.pause)::INT AS longest_pause_days, any_value(f.category_id) AS favourite_category_id
FROM users u LEFT JOIN paused l ON l.user_id = u.user_id LEFT JOIN favourites f ON f.user_id = u.user_id
GROUP BY u.user_id
