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
missing(table_name, column_name, row_id) AS (
    SELECT 'raw_catalog', 'author', src_pos FROM listings WHERE author IS NULL
    UNION ALL SELECT 'raw_catalog', 'title', src_pos FROM listings WHERE title IS NULL
    UNION ALL SELECT 'raw_catalog', 'category_name', src_pos FROM listings WHERE category_name IS NULL
    UNION ALL SELECT 'raw_stock', 'available_quantity', src_pos FROM raw_stock WHERE available_quantity IS NULL
    UNION ALL SELECT 'raw_users', 'email', src_pos FROM raw_users WHERE email IS NULL
    UNION ALL SELECT 'raw_users', 'user_name', src_pos FROM raw_users WHERE user_name IS NULL
    UNION ALL SELECT 'raw_holds', 'user_id', src_pos FROM raw_holds WHERE user_id IS NULL
    UNION ALL SELECT 'raw_holds', 'book_id', src_pos FROM raw_holds WHERE book_id IS NULL
    UNION ALL SELECT 'raw_holds', 'queue_start', src_pos FROM raw_holds WHERE isfinite(queue_start) IS NOT TRUE
    UNION ALL SELECT 'raw_loans', 'user_id', src_pos FROM raw_loans WHERE user_id IS NULL
    UNION ALL SELECT 'raw_loans', 'book_id', src_pos FROM raw_loans WHERE book_id IS NULL
    UNION ALL SELECT 'raw_loans', 'loan_start', src_pos FROM raw_loans WHERE isfinite(loan_start) IS NOT TRUE
)
SELECT DISTINCT * FROM missing
