SELECT l.loan_id, l.user_id, l.book_id, l.loan_due + INTERVAL 24 HOUR AS alert_at
FROM loans l
WHERE NOT EXISTS (
    FROM desk_events e
    WHERE e.kind = 'return' AND e.loan_id = l.loan_id AND e.ts BETWEEN l.loan_start AND l.loan_due
      AND e.received_at BETWEEN l.loan_start - INTERVAL 24 HOUR AND l.loan_due + INTERVAL 24 HOUR
)
