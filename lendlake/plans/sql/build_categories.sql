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
)
SELECT row_number() OVER (ORDER BY min(src_pos)) AS category_id, category_name, length(category_name) <= 256 AS accepted
FROM cleaned WHERE category_name IS NOT NULL GROUP BY category_name
