SELECT DISTINCT event_id, kind, ts,
       CASE WHEN kind IS NULL OR kind NOT IN ('request', 'return') THEN 'bad_kind'
            WHEN ts IS NULL OR book_id IS NULL OR (kind = 'request' AND user_id IS NULL)
                 OR (kind = 'return' AND loan_id IS NULL) THEN 'incomplete'
            WHEN received_at > ts + INTERVAL 24 HOUR THEN 'late'
            ELSE 'ok'
       END AS status
FROM desk_events
