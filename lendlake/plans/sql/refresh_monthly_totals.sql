SELECT strftime(l.loan_start, '%Y-%m') AS month, b.library_id, count(*) AS n_loans,
       count(*) - count(l.loan_end) AS open_loans,
       coalesce(sum(date_diff('day', l.loan_start::DATE, l.loan_end::DATE)), 0)::BIGINT AS total_days
FROM loans l LEFT JOIN books b ON b.book_id = l.book_id
GROUP BY 1, 2
