WITH markers(cell) AS (
    -- The cells that stand for "no value" in a catalog.
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
)
SELECT src_pos,
       CASE WHEN author NOT IN (FROM markers) THEN author END AS author,
       CASE WHEN title NOT IN (FROM markers) THEN title END AS title,
       CASE WHEN category_name NOT IN (FROM markers) THEN category_name END AS category_name,
       CASE WHEN reviews NOT IN (FROM markers) THEN reviews END AS reviews,
       CASE WHEN blurb NOT IN (FROM markers) THEN blurb END AS blurb
FROM raw_catalog
