WITH suite(report, row_count, headline) AS (
    SELECT 'count_loans', count(*), sum(count)::DOUBLE FROM (
        SELECT count(loan_id) AS count FROM loans)
    UNION ALL
    SELECT 'count_queues', count(*), sum(count)::DOUBLE FROM (
        SELECT count(queue_id) AS count FROM queues)
    UNION ALL
    SELECT 'count_users', count(*), sum(count)::DOUBLE FROM (
        SELECT count(user_id) AS count FROM users)
    UNION ALL
    SELECT 'count_books', count(*), sum(count)::DOUBLE FROM (
        SELECT count(book_id) AS count FROM books)
    UNION ALL
    SELECT 'count_categories', count(*), sum(count)::DOUBLE FROM (
        SELECT count(category_id) AS count FROM categories)
    UNION ALL
    SELECT 'count_loan_days', count(*), sum(count)::DOUBLE FROM (
        SELECT count(*) AS count FROM (SELECT date_trunc('day', loan_start) FROM loans GROUP BY 1))
    UNION ALL
    SELECT 'count_authors', count(*), sum(count)::DOUBLE FROM (
        SELECT count(*) AS count FROM (SELECT author FROM books GROUP BY author))
    UNION ALL
    SELECT 'top_categories', count(*), sum(loan_count)::DOUBLE FROM (
        SELECT c.category_name, count(l.loan_id) AS loan_count
        FROM loans l LEFT JOIN books b ON b.book_id = l.book_id LEFT JOIN categories c ON c.category_id = b.category_id
        GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5)
    UNION ALL
    SELECT 'top_authors', count(*), sum(loan_count)::DOUBLE FROM (
        SELECT b.author, count(l.loan_id) AS loan_count
        FROM loans l LEFT JOIN books b ON b.book_id = l.book_id
        GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5)
    UNION ALL
    SELECT 'largest_categories', count(*), sum(count)::DOUBLE FROM (
        SELECT c.category_name, count(b.book_id) AS count
        FROM books b LEFT JOIN categories c ON c.category_id = b.category_id
        GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5)
    UNION ALL
    SELECT 'monthly_top_book', count(*), sum(count)::DOUBLE FROM (
        SELECT m.date, b.title, m.count
        FROM (SELECT strftime(loan_start, '%Y-%m') AS date, book_id, count(loan_id) AS count FROM loans GROUP BY ALL) m
        LEFT JOIN books b ON b.book_id = m.book_id
        QUALIFY row_number() OVER (PARTITION BY m.date ORDER BY m.count DESC, m.book_id DESC) = 1)
    UNION ALL
    SELECT 'monthly_top_category', count(*), sum(count)::DOUBLE FROM (
        SELECT m.date, c.category_name, m.count
        FROM (SELECT strftime(l.loan_start, '%Y-%m') AS date, b.category_id, count(l.loan_id) AS count
              FROM loans l LEFT JOIN books b ON b.book_id = l.book_id GROUP BY ALL) m
        LEFT JOIN categories c ON c.category_id = m.category_id
        QUALIFY row_number() OVER (PARTITION BY m.date ORDER BY m.count DESC, m.category_id DESC NULLS FIRST) = 1)
    UNION ALL
    SELECT 'longest_borrowed_books', count(*), max(avg_loan_duration)::DOUBLE FROM (
        SELECT l.book_id, b.title, b.author, avg(epoch_us(l.loan_end) - epoch_us(l.loan_start)) AS avg_loan_duration
        FROM loans l LEFT JOIN books b ON b.book_id = l.book_id
        GROUP BY 1, 2, 3 HAVING count(l.loan_end) > 0
        ORDER BY 4 DESC, 1 LIMIT 10)
    UNION ALL
    SELECT 'loan_duration_stats', count(*), max(average_duration)::DOUBLE FROM (
        SELECT avg(kept) AS average_duration, min(kept) AS minimum_duration, max(kept) AS maximum_duration
        FROM (SELECT date_diff('day', loan_start::DATE, loan_end::DATE)::INT AS kept FROM loans))
    UNION ALL
    SELECT 'queue_wait_stats', count(*), max(average)::DOUBLE FROM (
        SELECT avg(waited) AS average, min(waited) AS minimum, max(waited) AS maximum
        FROM (SELECT epoch_us(queue_end) - epoch_us(queue_start) AS waited FROM queues))
)
SELECT * FROM suite
