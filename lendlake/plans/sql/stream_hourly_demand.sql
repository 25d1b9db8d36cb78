SELECT date_trunc('hour', e.ts) AS hour_start, b.library_id,
       count(DISTINCT e.event_id) FILTER (e.kind = 'request') AS n_requests,
       count(DISTINCT e.event_id) FILTER (e.kind = 'return') AS n_returns
FROM desk_events e LEFT JOIN books b ON b.book_id = e.book_id
WHERE e.kind IN ('request', 'return') AND e.received_at <= e.ts + INTERVAL 24 HOUR
GROUP BY 1, 2
