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
delivery AS (
    SELECT * FROM cleaned WHERE length(title) <= 256 AND length(author) <= 256 AND length(category_name) <= 256
),
category_ids AS (
    SELECT category_name, min(category_id) AS category_id FROM categories GROUP BY category_name
    UNION ALL
    SELECT category_name,
           coalesce(greatest((SELECT max(category_id) FROM categories), (SELECT max(category_id) FROM books)), 0)
           + row_number() OVER (ORDER BY min(src_pos))
    FROM delivery WHERE category_name NOT IN (SELECT category_name FROM categories) GROUP BY category_name
),
encoded AS (SELECT d.*, c.category_id FROM delivery d JOIN category_ids c ON c.category_name = d.category_name)
SELECT b.book_id, b.title, coalesce(d.author, b.author) AS author, coalesce(d.category_id, b.category_id) AS category_id,
       CASE WHEN d.author <> b.author OR d.category_id <> b.category_id THEN 'updated' ELSE 'unchanged' END AS action
FROM books b LEFT JOIN encoded d ON d.title = b.title
UNION ALL
SELECT (SELECT coalesce(max(book_id), 0) FROM books) + row_number() OVER (ORDER BY src_pos),
       title, author, category_id, 'inserted'
FROM encoded WHERE title NOT IN (SELECT title FROM books)
