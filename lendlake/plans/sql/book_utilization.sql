WITH spans AS (
    SELECT true AS is_loan, user_id, book_id, loan_start AS began, loan_end AS ended FROM loans
    WHERE loan_end IS NULL OR loan_end >= loan_start
    UNION ALL
    SELECT false, user_id, book_id, queue_start, queue_end FROM queues
    WHERE queue_end IS NULL OR queue_end >= queue_start
),
time_out AS (
    SELECT book_id,
           sum(greatest(0, epoch_us(least(ended, TIMESTAMP '2015-11-25'))
                           - epoch_us(greatest(began, TIMESTAMP '2015-01-01')))) / 3600000000 AS hours_out
    FROM spans WHERE is_loan GROUP BY book_id
),
demand AS (
    SELECT i.book_id, count(*) AS active
    FROM (SELECT DISTINCT book_id, began FROM spans) i
    JOIN spans s ON s.book_id = i.book_id AND s.began <= i.began AND coalesce(s.ended, 'infinity') > i.began
    GROUP BY i.book_id, i.began
)
SELECT b.book_id, coalesce(t.hours_out, 0) AS loaned_hours,
       CASE WHEN b.total_quantity >= 1 THEN coalesce(t.hours_out, 0) / 7872 / b.total_quantity END AS utilization,
       (SELECT coalesce(max(active), 0) FROM demand d WHERE d.book_id = b.book_id) AS peak_demand
FROM books b LEFT JOIN time_out t ON t.book_id = b.book_id
