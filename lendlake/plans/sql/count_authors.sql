SELECT count(*) AS count FROM (SELECT author FROM books GROUP BY author)
