SELECT *, n_loans < 2 AS can_borrow, n_holds < 2 AND n_loans + n_holds < 2 AS can_request
FROM (SELECT user_id,
             (SELECT count(*) FROM loans l WHERE l.user_id = u.user_id AND l.loan_end IS NULL) AS n_loans,
             (SELECT count(*) FROM queues q WHERE q.user_id = u.user_id AND q.queue_end IS NULL) AS n_holds
      FROM users u)
