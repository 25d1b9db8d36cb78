SELECT count(loan_id) AS count FROM loans
