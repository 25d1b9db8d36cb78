WITH readers AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS borrowers FROM (SELECT DISTINCT user_id, book_id FROM loans)
),
pairs AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared,
           any_value(a.borrowers + b.borrowers) - count(*) AS either
    FROM readers a JOIN readers b ON b.user_id = a.user_id AND b.book_id <> a.book_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY shared DESC, other_book_id)::INT AS rank,
       other_book_id, shared, shared / either AS jaccard
FROM pairs QUALIFY rank <= 5
