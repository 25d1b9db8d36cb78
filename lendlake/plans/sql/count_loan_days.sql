SELECT count(*) AS count FROM (SELECT date_trunc('day', loan_start) FROM loans GROUP BY 1)
