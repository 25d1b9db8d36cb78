SELECT (SELECT count(*) FROM loans) AS n_loans,
       (SELECT count(*) FROM queues) AS n_queues,
       (SELECT count(*) FROM users) AS n_users,
       (SELECT count(*) FROM books) AS n_books,
       (SELECT count(*) FROM categories) AS n_categories,
       (SELECT count(DISTINCT date_trunc('day', loan_start)) FROM loans) AS n_loan_days,
       (SELECT count(DISTINCT author) FROM books) AS n_authors
