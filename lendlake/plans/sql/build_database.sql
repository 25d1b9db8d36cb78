WITH markers(cell) AS (
    -- The cells that stand for "no value" in a catalog.
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
),
listings AS (
    SELECT src_pos,
           CASE WHEN author NOT IN (FROM markers) THEN author END AS author,
           CASE WHEN title NOT IN (FROM markers) THEN title END AS title,
           CASE WHEN category_name NOT IN (FROM markers) THEN category_name END AS category_name
    FROM raw_catalog
),
cleaned AS (
    SELECT * FROM listings WHERE author IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY src_pos) = 1
),
stocked AS (
    SELECT c.*, s.src_pos AS stock_pos, s.available_quantity,
           coalesce(length(title) <= 256 AND length(author) <= 256 AND length(category_name) <= 256
                    AND available_quantity >= 0, false) AS accepted
    FROM (SELECT *, row_number() OVER (ORDER BY src_pos) AS nth FROM cleaned) c
    LEFT JOIN (SELECT *, row_number() OVER (ORDER BY src_pos) AS nth FROM raw_stock) s ON s.nth = c.nth
),
timed_holds AS (
    SELECT * EXCLUDE (queue_start, queue_end),
           CASE WHEN isfinite(queue_start)
                THEN TIMESTAMP '2015-01-01' + to_microseconds(round(queue_start * 3600000000)::BIGINT) END AS began,
           CASE WHEN isfinite(queue_end)
                THEN TIMESTAMP '2015-01-01' + to_microseconds(round(queue_end * 3600000000)::BIGINT) END AS planned_end,
           CASE WHEN planned_end <= TIMESTAMP '2015-11-25' THEN planned_end END AS ended
    FROM (SELECT DISTINCT * FROM raw_holds)
    WHERE began IS NULL OR began <= TIMESTAMP '2015-11-25'
),
timed_loans AS (
    SELECT * EXCLUDE (loan_start, loan_end),
           CASE WHEN isfinite(loan_start)
                THEN TIMESTAMP '2015-01-01' + to_microseconds(round(loan_start * 3600000000)::BIGINT) END AS began,
           CASE WHEN isfinite(loan_end)
                THEN TIMESTAMP '2015-01-01' + to_microseconds(round(loan_end * 3600000000)::BIGINT) END AS planned_end,
           CASE WHEN planned_end <= TIMESTAMP '2015-11-25' THEN planned_end END AS ended
    FROM (SELECT DISTINCT * FROM raw_loans)
    WHERE began IS NULL OR began <= TIMESTAMP '2015-11-25'
),
people AS (
    SELECT src_pos,
           coalesce(length(email) <= 256 AND length(user_name) <= 256, false)
           AND row_number() OVER (PARTITION BY email ORDER BY src_pos) = 1 AS accepted
    FROM raw_users
),
loaded_users AS (SELECT src_pos FROM people WHERE accepted),
loaded_books AS (SELECT stock_pos FROM stocked WHERE accepted),
holds AS (
    SELECT src_pos, ended,
           coalesce(began IS NOT NULL AND user_id IN (FROM loaded_users) AND book_id IN (FROM loaded_books), false)
           AS accepted
    FROM timed_holds
),
verdicts(table_name, accepted, is_open) AS (
    SELECT 'libraries',
           length(library_name) <= 256 AND row_number() OVER (PARTITION BY library_name ORDER BY library_id) = 1, false
    FROM libraries
    UNION ALL
    SELECT 'categories', length(category_name) <= 256, false
    FROM cleaned WHERE category_name IS NOT NULL GROUP BY category_name
    UNION ALL SELECT 'books', accepted, false FROM stocked
    UNION ALL SELECT 'users', accepted, false FROM people
    UNION ALL SELECT 'queues', accepted, ended IS NULL FROM holds
    UNION ALL
    SELECT 'loans',
           coalesce(began IS NOT NULL AND user_id IN (FROM loaded_users) AND book_id IN (FROM loaded_books)
                    AND (ended IS NULL OR ended BETWEEN began AND began + INTERVAL 336 HOUR)
                    AND (queue_id IS NULL OR NOT isfinite(queue_id)
                         OR trunc(queue_id) IN (SELECT src_pos FROM holds WHERE accepted)), false),
           ended IS NULL
    FROM timed_loans
)
SELECT t.table_name, count(*) FILTER (accepted) AS loaded, count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (accepted AND is_open) AS open_rows
FROM unnest(['libraries', 'categories', 'books', 'users', 'queues', 'loans']) t(table_name)
LEFT JOIN verdicts v ON v.table_name = t.table_name
GROUP BY t.table_name
