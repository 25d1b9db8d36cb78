SELECT loan_id, min(loan_id) OVER (PARTITION BY user_id, book_id, loan_start) AS first_loan_id,
       user_id, book_id, loan_start
FROM loans QUALIFY loan_id > first_loan_id
