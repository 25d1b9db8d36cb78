WITH per_book AS (
    SELECT b.book_id, b.category_id, count(l.loan_id) AS n
    FROM books b LEFT JOIN loans l ON l.book_id = b.book_id GROUP BY 1, 2
),
totals AS (
    SELECT c.category_id, c.category_name, count(p.book_id) AS n_books, coalesce(sum(p.n), 0)::BIGINT AS n_loans,
           max(p.n) AS top_loans
    FROM categories c LEFT JOIN per_book p ON p.category_id = c.category_id GROUP BY 1, 2
)
SELECT category_id, category_name, n_books, n_loans,
       n_books / nullif(sum(n_books) OVER (), 0) AS book_share, n_loans / nullif(sum(n_loans) OVER (), 0) AS loan_share,
       n_loans / nullif(n_books, 0) AS loans_per_book, top_loans / nullif(n_loans, 0) AS top_book_share
FROM totals
