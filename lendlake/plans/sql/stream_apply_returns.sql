SELECT l.loan_id, coalesce(l.loan_end, min(e.ts)) AS loan_end, l.loan_end IS NULL AND count(e.ts) > 0 AS closed_by_feed
FROM loans l
LEFT JOIN desk_events e ON e.loan_id = l.loan_id AND e.kind = 'return' AND e.ts >= l.loan_start AND e.ts <= l.loan_due
GROUP BY l.loan_id, l.loan_end
