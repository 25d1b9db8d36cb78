WITH RECURSIVE readers AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS borrowers FROM (SELECT DISTINCT user_id, book_id FROM loans)
),
pairs AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared,
           any_value(a.borrowers + b.borrowers) - count(*) AS either
    FROM readers a JOIN readers b ON b.user_id = a.user_id AND b.book_id <> a.book_id
    GROUP BY 1, 2 HAVING count(*) >= 2
),
links AS MATERIALIZED (SELECT book_id, other_book_id FROM pairs WHERE shared * 10 >= either),
-- A community's lowest book has no lower neighbour, so the search starts from such books only.
reached(book_id, origin) AS (
    SELECT DISTINCT book_id, book_id FROM loans
    WHERE book_id NOT IN (SELECT book_id FROM links WHERE other_book_id < book_id)
    UNION
    SELECT k.other_book_id, r.origin FROM reached r JOIN links k ON k.book_id = r.book_id AND k.other_book_id > r.origin
)
SELECT book_id, min(origin) AS community_id, count(*) OVER (PARTITION BY min(origin)) AS community_size
FROM reached GROUP BY book_id
