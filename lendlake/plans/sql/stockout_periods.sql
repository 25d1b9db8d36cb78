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
),
starts AS (
    SELECT book_id, ts AS out_from FROM ledger WHERE total_quantity >= 1
    QUALIFY available <= 0 AND lag(available, 1, 1) OVER (PARTITION BY book_id ORDER BY ts) > 0
),
periods AS (
    SELECT *, (SELECT min(ts) FROM ledger g WHERE g.book_id = s.book_id AND g.ts > s.out_from AND g.available > 0)
              AS out_until
    FROM starts s
)
SELECT p.book_id, p.out_from, p.out_until, count(q.queue_id) AS holds_placed
FROM periods p
LEFT JOIN queues q
  ON q.book_id = p.book_id AND q.queue_start >= p.out_from AND q.queue_start < coalesce(p.out_until, 'infinity')
GROUP BY 1, 2, 3
