WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY count DESC, book_id DESC)::INT AS rank
    FROM (SELECT date_trunc('month', loan_start) AS first_day, book_id, count(*) AS count FROM loans GROUP BY ALL)
)
SELECT strftime(r.first_day, '%Y-%m') AS date, r.book_id, r.count, r.rank, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.book_id = r.book_id AND p.first_day + INTERVAL 1 MONTH = r.first_day
