WITH RECURSIVE used AS (SELECT * FROM loans WHERE loan_end IS NULL OR loan_end > loan_start),
links AS MATERIALIZED (
    SELECT e.loan_id AS earlier, s.loan_id AS later
    FROM (SELECT *, row_number() OVER (PARTITION BY book_id, loan_end ORDER BY loan_id) AS nth FROM used) e
    JOIN (SELECT *, row_number() OVER (PARTITION BY book_id, loan_start ORDER BY loan_id) AS nth FROM used
          WHERE queue_id IS NOT NULL) s
      ON s.book_id = e.book_id AND s.loan_start = e.loan_end AND s.nth = e.nth
),
chains(loan_id, first_loan_id, depth) AS (
    SELECT loan_id, loan_id, 0 FROM used WHERE loan_id NOT IN (SELECT later FROM links)
    UNION ALL
    SELECT k.later, c.first_loan_id, c.depth + 1 FROM chains c JOIN links k ON k.earlier = c.loan_id
)
SELECT *, (count(*) OVER (PARTITION BY first_loan_id))::INT AS chain_length FROM chains
