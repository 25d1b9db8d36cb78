WITH spelled AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(title)), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain_title,
              trim(regexp_replace(lower(nfc_normalize(author)), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain_author
    FROM books
)
SELECT book_id, min(book_id) OVER same AS work_id, count(*) OVER same AS listings,
       count(DISTINCT library_id) OVER same AS n_libraries, (sum(total_quantity) OVER same)::BIGINT AS copies
FROM spelled
WINDOW same AS (PARTITION BY plain_title, plain_author)
QUALIFY listings > 1
