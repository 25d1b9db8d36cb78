SELECT DISTINCT event_id,
       CASE WHEN NOT isnan(wanted_hours)
            THEN ts + to_microseconds(round(least(greatest(wanted_hours, 0), 336) * 3600000000)::BIGINT)
       END AS return_at,
       CASE WHEN NOT isnan(wanted_hours) THEN wanted_hours > 336 END AS capped
FROM desk_events WHERE kind = 'request'
