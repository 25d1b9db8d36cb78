WITH accounts AS (
    SELECT user_id, IF(address = '', user_id, min(user_id) OVER (PARTITION BY address)) AS kept_user_id
    FROM (SELECT user_id, translate(regexp_replace(coalesce(email, ''), '^ +| +$', '', 'g'),
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
          FROM users)
), activity AS (
    SELECT kept_user_id, is_loan, ended
    FROM (SELECT user_id, true AS is_loan, loan_end AS ended FROM loans
          UNION ALL SELECT user_id, false, queue_end FROM queues)
    JOIN accounts USING (user_id)
)
SELECT user_id, kept_user_id, count(*) FILTER (is_loan) AS n_loans, count(*) FILTER (NOT is_loan) AS n_holds,
       count(is_loan) FILTER (ended IS NULL) > 2 AS over_limit
FROM accounts LEFT JOIN activity USING (kept_user_id)
GROUP BY user_id, kept_user_id
