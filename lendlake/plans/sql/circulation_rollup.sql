WITH facts AS (
    SELECT b.library_id, b.category_id, strftime(l.loan_start, '%Y-%m') AS month, l.user_id, l.queue_id,
           date_diff('day', l.loan_start::DATE, l.loan_end::DATE) AS kept
    FROM loans l LEFT JOIN books b ON b.book_id = l.book_id
)
SELECT (3 - grouping(library_id) - grouping(category_id) - grouping(month))::INT AS level,
       library_id, category_id, month,
       count(*) AS n_loans, count(DISTINCT user_id) AS borrowers, count(queue_id) AS from_holds, avg(kept) AS avg_days
FROM facts GROUP BY ROLLUP (library_id, category_id, month) HAVING count(*) > 0
