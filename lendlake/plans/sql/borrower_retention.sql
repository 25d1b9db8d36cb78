WITH cohorts AS (
    SELECT user_id, first_month, count(*) OVER (PARTITION BY first_month) AS cohort_size
    FROM (SELECT user_id, date_trunc('month', min(loan_start)) AS first_month FROM loans GROUP BY user_id)
)
SELECT strftime(c.first_month, '%Y-%m') AS cohort, date_diff('month', c.first_month, l.loan_start)::INT AS months_since,
       c.cohort_size, count(DISTINCT l.user_id) AS active_users, count(DISTINCT l.user_id) / c.cohort_size AS retention
FROM loans l JOIN cohorts c ON c.user_id = l.user_id
GROUP BY 1, 2, 3
