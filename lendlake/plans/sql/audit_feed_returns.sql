WITH feed AS (
    SELECT loan_id, min(ts) AS feed_ts FROM desk_events
    WHERE kind = 'return' AND loan_id IS NOT NULL AND ts <= TIMESTAMP '2015-11-25' GROUP BY loan_id
)
SELECT coalesce(f.loan_id, l.loan_id) AS loan_id,
       CASE WHEN l.loan_id IS NULL THEN 'unknown_loan'
            WHEN f.feed_ts IS NOT NULL AND l.loan_end IS NULL THEN 'not_applied'
            WHEN f.feed_ts IS NULL AND l.loan_end IS NOT NULL THEN 'no_event'
            WHEN f.feed_ts <> l.loan_end THEN 'time_differs'
       END AS issue,
       f.feed_ts, l.loan_end
FROM feed f FULL JOIN loans l ON l.loan_id = f.loan_id
WHERE issue IS NOT NULL
