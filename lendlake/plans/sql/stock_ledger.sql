WITH used AS (SELECT * FROM loans WHERE loan_end IS NULL OR loan_end >= loan_start),
instants AS (
    SELECT book_id, loan_start AS ts FROM used UNION SELECT book_id, loan_end FROM used WHERE loan_end IS NOT NULL
),
ledger AS (
    SELECT i.book_id, i.ts, b.total_quantity, b.total_quantity - count(l.loan_id) AS available
    FROM instants i
    JOIN books b ON b.book_id = i.book_id
    LEFT JOIN used l ON l.book_id = i.book_id AND l.loan_start <= i.ts AND coalesce(l.loan_end, 'infinity') > i.ts
    GROUP BY 1, 2, 3
)
SELECT book_id, ts, available, available < 0 AS oversubscribed FROM ledger
